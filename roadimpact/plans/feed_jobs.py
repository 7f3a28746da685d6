"""Jobs over the raw sensor feed: curation, quarantine, the 5-minute grid, ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact import schemas
from roadimpact.operators import ordering, readings
from roadimpact.plans.inputs import load
from roadimpact.plans.outputs import published
from roadimpact.session import new_work_dir
from roadimpact.sources.keyed_log import KeyedLog
from roadimpact.sources.parts import read_parts


def readings_store(spark: SparkSession, path: str) -> KeyedLog:
    """The curated readings table, keyed by (sensor_id, ts), stored as a merge log."""
    return KeyedLog(spark, path, schemas.DETECTOR_READINGS, ["sensor_id", "ts"],
                    readings.winner_order, "ts")


def curated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (sensor_id, ts) of the whole feed."""
    return readings.curate_readings(load(spark, data_dir)["detector_readings"])


def merged_readings(spark: SparkSession, data_dir: str) -> KeyedLog:
    """The feed merged into a fresh curated table by calendar day of ingestion.

    Each ingestion day is one batch (its own log partition), all written by
    one distributed job; re-running a day rewrites only that day's partition
    with the same rows.
    """
    raw = load(spark, data_dir)["detector_readings"]
    store = readings_store(spark, f"{new_work_dir(spark, 'readings-upsert')}/curated")
    store.merge_batches(raw.withColumn("ingest_day", F.date_format("ingested_at", "yyyy-MM-dd")), "ingest_day")
    return store


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the curated table by calendar day of ingestion; return the table."""
    return merged_readings(spark, data_dir).current()


def readings_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed day by day, compact the curated table and count each day's rows as delivered and as stored."""
    store = merged_readings(spark, data_dir)
    store.compact()
    day = F.to_date("ts").alias("day")
    delivered = load(spark, data_dir)["detector_readings"].groupBy(day).agg(F.count(F.lit(1)).alias("n_delivered"))
    kept = store.log().groupBy(day).agg(F.count(F.lit(1)).alias("n_stored"))
    return delivered.join(kept, "day")


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with an unusable measurement, one row per failed check."""
    return published(readings.readings_quarantine(load(spark, data_dir)["detector_readings"]), "readings-quarantine")


def clean_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose three measurements are present and finite."""
    return readings.clean_nonfinite(load(spark, data_dir)["detector_readings"])


def readings_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flow per sensor and 5-minute mark of the curated feed."""
    return readings.five_minute_flow(load(spark, data_dir)["detector_readings"])


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, ISO week and hour of day of every 5-minute value."""
    grid = readings_5min(spark, data_dir)
    return grid.select("sensor_id", "Time", F.year("Time").alias("year"),
                       F.weekofyear("Time").alias("iso_week"), F.hour("Time").alias("hour"))


def ordered_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row numbered 1..n by ts, sensor_id, ingested_at, flow, occupancy, speed."""
    raw = load(spark, data_dir)["detector_readings"]
    order = [F.col(c).asc_nulls_first() for c in
             ["ts", "sensor_id", "ingested_at", "flow", "occupancy", "speed"]]
    return ordering.dense_row_index(raw, order).select(
        "row_index", "sensor_id", "ts", "flow", "occupancy", "speed", "ingested_at")


def union_parts(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of feed part files read as one table, repeats kept."""
    return read_parts(spark, folder, schemas.DETECTOR_READINGS)
