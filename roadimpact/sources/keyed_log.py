"""A keyed table kept as an append-only log of merged batches.

Without a table format that supports MERGE, an upsert is stored as a log:
each batch is reduced to its winning row per key and written to its own
partition ``batch=<key>``; reading reduces the whole log again.  The winner
is the first row under a total order (the given order, then every other
column descending), i.e. a maximum, which is associative, commutative and
idempotent, so

* merging batches in any order gives the same table,
* re-merging a batch (a retried or restarted job) rewrites the same
  partition with the same rows and changes nothing,
* late batches simply win where their rows are later.

Batches are range partitioned on (batch, key), the time column first where it
is part of the key.  That one shuffle brings the rows of a key together and also
lays out the files: a small batch is one file while a batch holding a large
share of the rows is split over several writers, and Parquet row-group
statistics let a reader interested in some days skip the rest of the log.

A log that holds a single batch, as after a compaction, is the table already, so
it is read without a shuffle.

A log of many batches holds many files and rows that later ones replaced, so
``compact`` writes the current rows to a log of their own and then switches to
it.  The switch is one small file, the list of versions; the highest version
named there is in use.  So a reader sees the old log or the new one, both of
which hold the same table, and a compaction that stops half-way leaves the old
log in use.  Older versions stay on disk for readers that still use them; delete
their folders when none does.  Merges and compactions must take turns.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadimpact.sources.tables import read_or_empty

#: Batch that holds a compaction's rows; no other batch may have this name.
COMPACTED = "_compacted"


class KeyedLog:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 order: Callable[[], list[Column]], day_of: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        # The time column first, so that files hold ranges of it.
        self.keys = sorted(keys, key=lambda name: name != day_of)
        self.order = order
        self.day_of = day_of
        self.columns = [f.name for f in schema.fields]

    def version(self) -> int:
        """Number of compactions that the log in use has behind it."""
        switches = read_or_empty(self.spark, f"{self.path}/versions", "version int")
        return switches.agg(F.max("version")).first()[0] or 0

    def log_path(self, version: int | None = None) -> str:
        """Folder of the log in use, or of the given version."""
        return f"{self.path}/log-{self.version() if version is None else version:06d}"

    def _reduce(self, df: DataFrame, extra: list[str]) -> DataFrame:
        others = [c for c in self.columns if c not in self.keys]
        order = self.order() + [F.col(c).desc_nulls_last() for c in others]
        rank = F.row_number().over(Window.partitionBy(*extra, *self.keys).orderBy(*order))
        return (df.withColumn("_rank", rank).filter(F.col("_rank") == 1)
                .select(*self.keys, *extra, *others))

    def merge(self, batch: DataFrame, batch_key: str) -> None:
        """Merge one batch; re-merging the same batch under the same key changes nothing."""
        self._write(batch, batch_key, self.log_path())

    def merge_batches(self, rows: DataFrame, batch_col: str) -> None:
        """Merge several batches at once, ``batch_col`` naming each row's batch."""
        self._write(rows, F.col(batch_col), self.log_path())

    def _write(self, rows: DataFrame, batch: str | Column, path: str) -> None:
        (self.arranged(rows, batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(path))

    def arranged(self, rows: DataFrame, batch: str | Column) -> DataFrame:
        """The winning rows in the order in which they are written; ``batch`` names their one batch or each row's."""
        if isinstance(batch, str):
            ranged = rows.select(*self.columns).repartitionByRange(*self.keys)
            reduced = self._reduce(ranged, []).withColumn("batch", F.lit(batch))
        else:
            ranged = rows.select(*self.columns, batch.cast("string").alias("batch")).repartitionByRange("batch", *self.keys)
            reduced = self._reduce(ranged, ["batch"])
        return reduced.sortWithinPartitions("batch", self.day_of)

    def log(self, days: list[str] | None = None) -> DataFrame:
        """All rows of the merged batches (optionally of some days)."""
        return self._of_days(self._stored(), days)

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path(), StructType([*self.schema, StructField("batch", StringType())]))

    def _of_days(self, df: DataFrame, days: list[str] | None) -> DataFrame:
        if days is not None:
            if not days:
                return df.filter(F.lit(False)).select(*self.columns)
            # The range reaches the file statistics; the membership test picks the days within it.
            t = F.col(self.day_of)
            first, last = (F.to_timestamp_ntz(F.lit(f"{d} 00:00:00")) for d in (min(days), max(days)))
            df = df.filter((t >= first) & (t < F.timestamp_add("DAY", F.lit(1), last))
                           & F.to_date(t).isin([date.fromisoformat(d) for d in days]))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def current(self, days: list[str] | None = None) -> DataFrame:
        """One row per key: the winning row over all merged batches (optionally of some days)."""
        stored = self._stored()
        rows = self._of_days(stored, days)
        batches = {file.rsplit("/", 2)[-2] for file in stored.inputFiles()}
        return rows if len(batches) == 1 else self._reduce(rows, []).select(*self.columns)

    def compact(self) -> None:
        """Store the current rows alone, in files whose number follows from their size, and switch to them."""
        version = self.version() + 1
        self._write(self.current(), COMPACTED, self.log_path(version))
        self.spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(
            f"{self.path}/versions")
