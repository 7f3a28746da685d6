"""Streaming crash-to-sensor matching.

Crash reports arrive as files, re-exported copies included.  Spark's
streaming ``dropDuplicates`` on case_id keeps one report per case in its
state store (restored from the checkpoint on restart), the stream joins the
static sensor grid cells, and the Parquet file sink commits each micro-batch
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadimpact import schemas
from roadimpact.operators import spatial
from roadimpact.session import new_work_dir, prepare
from roadimpact.sources import tables


def crash_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.COLLISIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_crash_matching(spark: SparkSession, reports: DataFrame, sensors: DataFrame, out_dir: str,
                       max_m: float = spatial.DEFAULT_MAX_M) -> None:
    """Match streaming reports to sensors into ``out_dir/pairs``; checkpoint in ``out_dir``."""
    pairs = spatial.match_crashes_to_sensors(reports, sensors, max_m)
    query = (pairs.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start(f"{out_dir}/pairs"))
    query.awaitTermination()


def stream_crash_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream crash reports through the matcher; return the matched pairs."""
    prepare(spark)
    out = new_work_dir(spark, "crash-match-stream")
    reports = crash_stream(spark, tables.stream_path(spark, data_dir, "collisions",
                                                           ["case_id", "latitude", "longitude", "direction"]))
    run_crash_matching(spark, reports, tables.read_sensor_meta(spark, data_dir), out)
    return spark.read.schema(schemas.MATCHED_PAIRS).parquet(f"{out}/pairs")
