"""Shared stages of the jobs: matched pairs, crash windows, aligned rows, pair impact."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact.functions.timecols import ntz_literal
from roadimpact.operators import align, crashes, impact, readings, spatial, windows
from roadimpact.session import checkpoint_root, new_work_dir, prepare
from roadimpact.sources import tables


def load(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    prepare(spark)
    return {
        "collisions": tables.read_collisions(spark, data_dir),
        "sensor_meta": tables.read_sensor_meta(spark, data_dir),
        "detector_readings": tables.read_detector_readings(spark, data_dir),
    }


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, its lineage cut.

    For inputs of multi-pass steps (ranking, moments then scoring, the range and
    then the counts of a histogram), so each pass reads the stored rows instead
    of recomputing the crash windows.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def matched_pairs(spark: SparkSession, data_dir: str,
                  max_m: float = spatial.DEFAULT_MAX_M) -> DataFrame:
    t = load(spark, data_dir)
    return spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"], max_m)


def stored_pair_events(spark: SparkSession, collisions: DataFrame, pairs: DataFrame) -> DataFrame:
    """(case_id, sensor_id, event_time) of the matched pairs of usable crashes, stored."""
    path = new_work_dir(spark, "pair-events")
    windows.pair_events(pairs, crashes.crash_events(collisions)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def near_windows(feed: DataFrame, buckets: DataFrame) -> DataFrame:
    """The feed from the first window to the last; the scan can skip files by these limits."""
    first, last = buckets.agg(F.min("lo"), F.max("hi")).first()
    if first is None:
        return feed
    margin = timedelta(seconds=300)  # readings move to a 5-minute mark at most 150 seconds away
    # As text: a Python datetime would become an instant of the driver's own time zone.
    return feed.filter(F.col("ts").between(ntz_literal(str(first - margin)), ntz_literal(str(last + margin))))


def window_rows(spark: SparkSession, data_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """Crash windows over the 5-minute grid built from the raw feed, of all matched pairs or of those given.

    The matched pairs are stored first: they are few next to the feed, and tell
    which sensors, time buckets and time span of it are read and shuffled at all.
    """
    t = load(spark, data_dir)
    if pairs is None:
        pairs = spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"])
    pair_events = stored_pair_events(spark, t["collisions"], pairs)
    buckets = windows.with_buckets(pair_events)
    feed = near_windows(t["detector_readings"], buckets)
    grid = readings.five_minute_flow(feed, keep_bucket=True, wanted=buckets.select("sensor_id", "bucket").distinct())
    return windows.crash_window_from_events(pair_events, grid)


def history(spark: SparkSession, data_dir: str, matched_only: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The 5-minute grid over the whole feed, the crash windows cut from it, and the matched pairs with their times.

    The grid is stored, so the feed is read once however often its history is
    used.  ``matched_only`` leaves sensors without any crash out of it.
    """
    t = load(spark, data_dir)
    pairs = spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"])
    pair_events = stored_pair_events(spark, t["collisions"], pairs)
    feed = t["detector_readings"]
    if matched_only:
        feed = feed.join(pair_events.select("sensor_id").distinct(), "sensor_id", "left_semi")
    path = new_work_dir(spark, "traffic-grid")
    readings.five_minute_flow(feed).write.parquet(path)
    grid = spark.read.parquet(path)
    return grid, windows.crash_window_from_events(pair_events, grid), pair_events


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return align.flag_crash_time(window_rows(spark, data_dir))


def aligned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return align.align_on_flag(flagged_rows(spark, data_dir))


def pair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.pair_impact(aligned_rows(spark, data_dir))


def deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.impact_delta(pair_impact(spark, data_dir))


def recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.recovery_time(pair_impact(spark, data_dir))
