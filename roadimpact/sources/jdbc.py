"""Relational tables over JDBC, read in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None,
              schema: StructType | None = None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range queries on ``partition_column``.

    The bounds only set the stride: the first range also takes every value
    below ``lower_bound`` (and nulls) and the last every value above
    ``upper_bound``, so all stored rows are read whatever the bounds.  When a
    schema is given, columns are cast to it so types do not depend on the
    database driver.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if schema is None:
        return df
    lookup = {c.lower(): c for c in df.columns}
    return df.select([df[lookup[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])
