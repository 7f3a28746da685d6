"""A folder of part files read as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parts(spark: SparkSession, folder: str, schema: StructType,
               file_format: str = "parquet") -> DataFrame:
    """Union of every part file in ``folder``, repeats kept, with a fixed schema."""
    return spark.read.schema(schema).format(file_format).load(folder)
