"""Parquet conversion of a CSV folder with a size report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadimpact.sources.csv import read_csv

_MB = 1_048_576.0

REPORT_SCHEMA = "row_count bigint, csv_mb double, parquet_mb double, saved_pct double"


def folder_bytes(spark: SparkSession, df_files: DataFrame) -> DataFrame:
    """Total bytes of the distinct data files behind a file-based DataFrame."""
    return (df_files.select(F.col("_metadata.file_path").alias("p"),
                            F.col("_metadata.file_size").alias("b"))
            .dropDuplicates(["p"]).agg(F.coalesce(F.sum("b"), F.lit(0)).alias("bytes")))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str,
                   schema: StructType) -> DataFrame:
    """Copy a CSV folder to Parquet and report rows and sizes.

    Returns one row: row_count, csv_mb, parquet_mb and
    saved_pct = (csv_mb - parquet_mb) / csv_mb * 100.  Raises
    FileNotFoundError when the CSV folder does not exist.
    """
    if not path_exists(spark, csv_path):
        raise FileNotFoundError(f"CSV input folder not found: {csv_path}")
    rows = read_csv(spark, csv_path, schema)
    rows.write.mode("overwrite").parquet(parquet_path)
    written = spark.read.parquet(parquet_path)
    row_count = written.count()
    csv_bytes = folder_bytes(spark, read_csv(spark, csv_path, schema)).first()["bytes"]
    parquet_bytes = folder_bytes(spark, written).first()["bytes"]
    csv_mb, parquet_mb = csv_bytes / _MB, parquet_bytes / _MB
    saved = (csv_mb - parquet_mb) / csv_mb * 100.0 if csv_mb else None
    return spark.createDataFrame([(row_count, csv_mb, parquet_mb, saved)], REPORT_SCHEMA)
