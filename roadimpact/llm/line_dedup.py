"""Removes lines that many documents share, keeping them in one document.

A line's key is the line without ASCII blanks at its ends and with A-Z
lower-cased.  Keys long enough and found in enough documents lose their lines
everywhere but in the document with the largest ``doc_id`` that holds them.

Only hashes travel.  They are range-partitioned on the hash and a salt, so that
a line in a third of all documents is spread over several tasks, and sorted
within by document and position; one pass over the sorted rows takes each
group's first occurrence, and the few salts of a hash are then merged.  The
result is a keep bitmap for each document that loses lines, compressed to run
lengths, not text.

A null or empty text is one empty line.  Rows that share a ``doc_id`` are one
document: a line counts once for them, and a bitmap would mix their lines, so
they are told apart by the hash of their text.  Rows without a ``doc_id`` count
as the smallest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadimpact.llm.text import BLANKS
from roadimpact.session import new_work_dir

#: Groups that one line's documents are dealt out to.
SALTS = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """Stripped and lower-cased; ``lower`` is the faster way where all is ASCII."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line that is long enough: ``doc_id, text_hash, position`` and a 128-bit ``hash``."""
    key = F.col("key")
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))))
            .where(F.length("col") >= min_chars)
            .select("doc_id", "text_hash", F.col("pos").alias("position"), line_key(F.col("col")).alias("key"))
            .where(F.length(key) >= min_chars)
            .select("doc_id", "text_hash", "position",
                    F.struct(F.xxhash64(key), F.xxhash64(F.lit("second half"), key)).alias("hash")))


def shared_lines(hashes: DataFrame, min_docs: int) -> DataFrame:
    """Hashes of lines found in at least ``min_docs`` documents, and the document that keeps them."""
    group = Window.partitionBy("hash", "salt").orderBy(F.desc("doc_id"), "position")
    firsts = (hashes.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
              .repartitionByRange("hash", "salt")
              .withColumn("new", F.coalesce(~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(group)), F.lit(True))
                          | (F.row_number().over(group) == 1))
              .where("new"))  # the first line of each document in the group, largest document first
    return (firsts.groupBy("hash").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("docs") >= min_docs).select("hash", "keeper"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """A row for each document that loses lines: ``doc_id, text_hash, runs``.

    ``runs`` are the lengths of the runs in its bitmap in turn: lines kept,
    lines dropped, lines kept, and so on; lines after the last run are kept.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "line-hashes")
    line_hashes(docs, min_chars).write.mode("overwrite").parquet(f"{path}/lines")
    hashes = spark.read.parquet(f"{path}/lines")
    # Stored, so that Spark knows its size: few shared lines are broadcast, and a hot line's join can be split.
    shared_lines(hashes, min_docs).write.mode("overwrite").parquet(f"{path}/shared")
    dropped = (hashes.join(spark.read.parquet(f"{path}/shared"), "hash")
               .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("position")).alias("at")))
    at = F.col("at")
    starts = F.filter(at, lambda p, i: (i == 0) | (F.get(at, i - 1) < p - 1))
    ends = F.filter(at, lambda p, i: (i == F.size(at) - 1) | (F.get(at, i + 1) > p + 1))
    edges = F.flatten(F.zip_with(starts, ends, lambda start, end: F.array(start, end + 1)))
    runs = F.transform(edges, lambda edge, i: edge - F.when(i == 0, 0).otherwise(F.get(edges, i - 1)))
    return dropped.select("doc_id", "text_hash", runs.alias("runs"))


def dropped_flags(runs: Column) -> Column:
    """The bitmap as an array of booleans, true where a line is dropped; it ends with the last dropped line."""
    return F.flatten(F.transform(runs, lambda n, i: F.array_repeat(i % 2 == 1, n)))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents with the shared lines taken out of ``text``; adds ``n_lines`` and ``n_dropped``.

    All other columns stay as they are.  A text that loses nothing is unchanged,
    a null text included.
    """
    bitmaps = keep_bitmaps(docs.select("doc_id", "text"), min_chars, min_docs).alias("bitmaps")
    docs = docs.withColumn("text_hash", F.xxhash64("text")).alias("docs")
    same = [F.col(f"docs.{name}").eqNullSafe(F.col(f"bitmaps.{name}")) for name in ("doc_id", "text_hash")]
    found = docs.join(bitmaps, same, "left").select("docs.*", "runs").withColumns(
        {"lines": lines_of(F.col("text")), "flags": dropped_flags(F.col("runs"))})
    kept = F.filter("lines", lambda line, i: ~F.coalesce(F.get("flags", i), F.lit(False)))
    n_dropped = F.size(F.filter("flags", lambda flag: flag))
    return (found.withColumns({
                "text": F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
                "n_lines": F.size("lines").cast("long"),
                "n_dropped": F.when(F.col("runs").isNull(), 0).otherwise(n_dropped).cast("long")})
            .drop("runs", "lines", "flags", "text_hash"))
