"""Finds secrets in documents and tells them from strings that only look like one.

A candidate is a run of letters, digits and the signs of base 64: at least 12 of
them with a digit among them, at least 8 right after an equals sign or colon, or
the form of a cloud access key.  A random forest, trained from labelled findings, judges each
candidate by its length, how often it changes between kinds of characters, how
much of it dictionary words cover, where the document comes from, and the words
on either side.  The dictionary is every word that enough documents use.

Null and empty texts have no candidates.  Where all labelled findings are of one
kind, that is the answer for every candidate; without any there is no answer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNS = "A-Za-z0-9+/_-"
LONG = f"(?=[A-Za-z+/_-]*+[0-9])[{SIGNS}]{{12,}}+"
ASSIGNED = f"(?<=[=:] {{0,2}}[\"']?)[{SIGNS}]{{8,}}+"
ACCESS_KEY = f"AKIA[A-Z2-7]{{16}}(?![{SIGNS}])"
CANDIDATE = f"(?<![{SIGNS}])(?:{LONG}|{ASSIGNED}|{ACCESS_KEY})=*+"
#: A step from one kind of character to another.
TRANSITION = "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"
NUMBERS = ["length", "digits", "capitals", "transitions", "variety", "coverage"]
WORDS = ["source", "word_before", "word_after"]
#: Labelled findings that the forest is trained on, at most about this many.
TRAINING_ROWS = 50_000


def share_of(kind: str) -> Column:
    """Share of the candidate's characters that are of a kind."""
    return F.regexp_count("candidate", F.lit(kind)) / F.length("candidate")


def candidates(docs: DataFrame) -> DataFrame:
    """One row for each candidate: ``doc_id, source, nth`` (its number in the text), ``candidate`` and features."""
    # The text between candidates holds their neighbours: the piece before each, and the one after.
    between = F.split("text", CANDIDATE, -1)
    found = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                         F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
                         between.alias("between"))
             .where(F.size("found") > 0)
             .select("doc_id", "source", F.posexplode(F.zip_with(
                 F.arrays_zip(F.col("found").alias("candidate"), F.expr("slice(between, 1, size(found))").alias("before")),
                 F.expr("slice(between, 2, size(found))"),
                 lambda own, after: F.struct(own["candidate"].alias("candidate"), F.right(own["before"], F.lit(60)).alias("before"),
                                             F.left(after, F.lit(60)).alias("after"))))))
    return found.select("doc_id", "source", F.col("pos").alias("nth"), "col.*").select(
        "doc_id", "source", "nth", "candidate",
        F.length("candidate").cast("double").alias("length"),
        share_of("[0-9]").alias("digits"), share_of("[A-Z]").alias("capitals"), share_of(TRANSITION).alias("transitions"),
        (F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate")).alias("variety"),
        F.regexp_extract(F.lower("before"), r"(\w+)\W*$", 1).alias("word_before"),
        F.regexp_extract(F.lower("after"), r"^\W*(\w+)", 1).alias("word_after"))


def dictionary(docs: DataFrame, min_docs: int = 20) -> DataFrame:
    """Words of at least four letters that ``min_docs`` documents use."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,}+"), F.lit(0)))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").count()
            .where(F.col("count") >= min_docs).select("word"))


def with_coverage(found: DataFrame, words: DataFrame) -> DataFrame:
    """Adds the share of each candidate's characters that lie in dictionary words."""
    runs = F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{4,}+"), F.lit(0))
    # Candidates with the same text have the same coverage, and few have letters enough for a word.
    covered = (found.select("candidate").distinct().select("candidate", F.explode(runs).alias("word"))
               .join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("letters")))
    return (found.join(covered, "candidate", "left")
            .withColumn("coverage", F.coalesce(F.col("letters"), F.lit(0)) / F.col("length")).drop("letters"))


def fit(labelled: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel | float | None:
    """Trains the forest on candidates with an ``is_secret`` column; rows where it is null are left out.

    Gives the one probability instead where the labels leave nothing to learn, or None without labels.
    """
    labelled = labelled.where("is_secret is not null").withColumn("label", F.col("is_secret").cast("double"))
    counts = dict(labelled.groupBy("label").count().collect())
    if len(counts) < 2:
        return next(iter(counts), None)
    share = min(1.0, TRAINING_ROWS / sum(counts.values()))
    draw = F.pmod(F.xxhash64("doc_id", "nth"), F.lit(1_000_000)) / 1_000_000
    return Pipeline(stages=[
        FeatureHasher(inputCols=WORDS, outputCol="hashed_words", numFeatures=512),
        VectorAssembler(inputCols=[*NUMBERS, "hashed_words"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.2", seed=7),
    ]).fit(labelled.where(draw < share))


def judge(found: DataFrame, model: PipelineModel | float | None) -> DataFrame:
    """Adds ``probability`` of being a secret and the decision ``is_secret``, by what ``fit`` has learned."""
    if isinstance(model, PipelineModel):
        scored = model.transform(found).withColumn("probability", vector_to_array("probability")[1])
    else:
        scored = found.withColumn("probability", F.lit(model).cast("double"))
    return scored.withColumn("is_secret", F.col("probability") >= 0.5).select(*found.columns, "probability", "is_secret")
