"""Jobs over crash reports and the sensor registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact import schemas
from roadimpact.operators import crashes, ordering, spatial
from roadimpact.plans.inputs import load, matched_pairs
from roadimpact.plans.outputs import published
from roadimpact.session import new_work_dir
from roadimpact.sources import csv as csv_io
from roadimpact.sources.keyed_log import KeyedLog
from roadimpact.sources.parquet import csv_to_parquet


def crash_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated event per case with its crash time as a timestamp."""
    return publish_crash_events(spark, data_dir, new_work_dir(spark, "crash-events"))[0]


def crash_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases failing validation, one row per (case_id, reason)."""
    return publish_crash_events(spark, data_dir, new_work_dir(spark, "crash-events"))[1]


def publish_crash_events(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Upserts events by case_id into ``out_dir/crash_events``, writes the quarantine beside it; returns both."""
    collisions = load(spark, data_dir)["collisions"]
    store = KeyedLog(spark, f"{out_dir}/crash_events", schemas.CRASH_EVENTS, ["case_id"],
                     lambda: [F.col(c).desc_nulls_last() for c in ("event_time", "latitude", "longitude", "direction")],
                     "event_time")
    store.merge(crashes.crash_events(collisions), "full")
    crashes.crash_quarantine(collisions).write.mode("overwrite").parquet(f"{out_dir}/crash_quarantine")
    return store.current(), spark.read.parquet(f"{out_dir}/crash_quarantine")


def direction_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's travel direction as a word, and the opposite word."""
    return spatial.direction_words(load(spark, data_dir)["sensor_meta"])


def crash_sensor_match(spark: SparkSession, data_dir: str, max_m: float = spatial.DEFAULT_MAX_M) -> DataFrame:
    """Crash-sensor pairs: same direction, upstream, inside the box, within max_m metres."""
    return published(matched_pairs(spark, data_dir, max_m), "matched-pairs", csv=True, one_file=True)


def case_sensor_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs with the crash's date and time text."""
    t = load(spark, data_dir)
    times = spatial.case_sensor_times(matched_pairs(spark, data_dir), t["collisions"])
    return published(times, "case-sensor-times", csv=True, one_file=True)


def nearest_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched crash the closest upstream sensor and its number of candidates."""
    return spatial.nearest_sensor(matched_pairs(spark, data_dir))


def match_counts_by_radius(spark: SparkSession, data_dir: str,
                           radii: Sequence[float] = (250.0, 500.0, 1000.0, 2000.0)) -> DataFrame:
    """Pairs and crashes matched at several search radii."""
    t = load(spark, data_dir)
    return spatial.match_counts_by_radius(t["collisions"], t["sensor_meta"], radii)


def secondary_crashes(spark: SparkSession, data_dir: str, within_s: int = spatial.SECONDARY_WITHIN_S,
                      max_m: float = spatial.DEFAULT_MAX_M) -> DataFrame:
    """Crashes upstream of an earlier one while its effects could still last."""
    return spatial.secondary_crashes(crashes.crash_events(load(spark, data_dir)["collisions"]), within_s, max_m)


def preview_topn(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First n crash reports in case order, for a quick look."""
    cols = ["case_id", "collision_date", "collision_time", "latitude", "longitude", "direction", "primary_road"]
    return ordering.preview_topn(load(spark, data_dir)["collisions"].select(*cols), [F.col("case_id")], n)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash events written as CSV with a header and read back with their schema."""
    out = new_work_dir(spark, "crash-events-csv")
    csv_io.write_csv(crashes.crash_events(load(spark, data_dir)["collisions"]), out)
    return csv_io.read_csv(spark, out, schemas.CRASH_EVENTS)


def csv_parquet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs written as CSV, copied to Parquet, with the size saved."""
    work = new_work_dir(spark, "pairs-csv-parquet")
    csv_io.write_csv(matched_pairs(spark, data_dir), f"{work}/pairs_csv")
    return csv_to_parquet(spark, f"{work}/pairs_csv", f"{work}/pairs_parquet", schemas.MATCHED_PAIRS)
