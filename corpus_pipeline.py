"""Turns the documents table into packed training sequences, stage by stage.

Each stage reads what the one before it has kept, so a stage can be rerun alone
from its predecessor's files.  All but the last return documents with the columns
they came with.

A row without text is rejected by the first stage; rows without ``doc_id`` can be
neither duplicates nor leaks of anything and stay; rows that share a ``doc_id``
are one document and stay or go together.  Texts of any length are read whole.
Columns beyond those of the documents table pass through, whatever their names,
and an empty table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact.llm import decontamination, language, line_dedup, near_duplicates, packing
from roadimpact.llm.text import prepare_for_texts, table, tokenizer_file
from roadimpact.session import new_work_dir


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns that an operator reads, and the whole row as one more, so that no name of its own can clash."""
    return docs.select(*columns, F.struct("*").alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language that the labelled ones teach."""
    prepare_for_texts(spark)
    judged = language.with_language(carried(docs, "text"), language.fit(docs))
    return judged.where("language.accepted").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all but one of them."""
    left = line_dedup.drop_shared_lines(carried(docs, "doc_id", "text"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars).alias("document")
                       ).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark", "item_id", "text"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's result is written and read again."""
    path = new_work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
