"""Fixed-schema readers of the four input tables.

A data set is a folder holding ``collisions``, ``sensor_meta``,
``detector_readings`` and ``traffic_panel`` as Parquet.  Readers take the
folder as an argument and always apply the types of ``roadimpact.schemas``,
so the scan reads only the columns a job uses and never infers types.

Spark reads a column of a given schema that the files lack as nulls, which would
turn a misspelt column into empty results.  The readers leave such a column out
instead, so every job that uses it stops with an error that names it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadimpact import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]) -> str:
    """Path from which a stream reads a table, be it one file or a folder of part files.

    A plain path must be a folder for a stream; a pattern may match either.  An
    absent table or column is an error here, since the stream would just wait for
    files, or read nulls.
    """
    path = table_path(data_dir, name)
    spark.read.parquet(path).select(*columns)
    return f"{path[:-1]}[{path[-1]}]"


def _read(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` that the stored table has, in its types."""
    path = table_path(data_dir, name)
    stored = {column.lower() for column in spark.read.parquet(path).columns}
    return spark.read.schema(StructType([f for f in schema if f.name.lower() in stored])).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet files in ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "collisions", schemas.COLLISIONS)


def read_sensor_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "sensor_meta", schemas.SENSOR_META)


def read_detector_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "detector_readings", schemas.DETECTOR_READINGS)


def read_traffic_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide panel: ``index``, ``Time`` and one ``sensor_<id>`` column per sensor.

    Its sensor columns vary by data set, so the schema is taken from the file
    footer; ``Time`` is read as a wall-clock timestamp.
    """
    df = spark.read.parquet(table_path(data_dir, "traffic_panel"))
    return df.withColumn("Time", df["Time"].cast("timestamp_ntz"))
