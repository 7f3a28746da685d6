"""A table stored by calendar day whose days are replaced as a whole.

Incremental jobs recompute the days a micro-batch touched and replace just
those day partitions (dynamic partition overwrite).  Each replaced day also
gets one marker row, so a day whose rows all disappeared is still replaced
rather than left holding its old rows; readers drop the markers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from roadimpact.sources.tables import read_or_empty

_MARKER = "_marker"


def day_text(ts_col) -> "F.Column":
    return F.date_format(ts_col, "yyyy-MM-dd")


def on_days(ts_col, days: list[str]) -> "F.Column":
    """Whether a time falls on one of ``days``; compares dates, as making a text of every row's day is slow."""
    return F.to_date(ts_col).isin([dt.date.fromisoformat(d) for d in days])


class DayTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, day_of: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.day_of = day_of

    def replace_days(self, rows: DataFrame, days: list[str]) -> None:
        """Replace the given days with ``rows`` (rows outside those days are dropped)."""
        if not days:
            return
        (self.arranged(rows, days).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.path))

    def arranged(self, rows: DataFrame, days: list[str]) -> DataFrame:
        """The rows of the given days and their markers, as they are written: ranges of time, a heavy day over several writers."""
        body = (rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
                .filter(on_days(self.day_of, days)).withColumn(_MARKER, F.lit(False)))
        # A marker stands at the start of its day, so it shares a file with the day's first rows.
        markers = self.spark.createDataFrame([(f"{d} 00:00:00",) for d in days], "start string").select(
            *[(F.col("start") if f.name == self.day_of else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in self.schema.fields], F.lit(True).alias(_MARKER))
        # The day's text is made after the shuffle, which the time alone serves.
        return body.unionByName(markers).repartitionByRange(self.day_of).withColumn("day", day_text(F.col(self.day_of)))

    def read(self, days: list[str] | None = None) -> DataFrame:
        df = read_or_empty(self.spark, self.path,
                           StructType([*self.schema, StructField(_MARKER, BooleanType()), StructField("day", StringType())]))
        if days is not None:
            df = df.filter(F.col("day").isin(list(days)))
        return (df.filter(~F.col(_MARKER))
                .select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]))
