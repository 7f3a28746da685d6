"""Align window rows on the crash: nearest-time flag, minute offsets, as-of look-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadimpact.functions.timecols import epoch_seconds, minute_offset, time_bucket

FLAG_TOLERANCE_S = 150


def flag_crash_time(window: DataFrame, tolerance_s: int = FLAG_TOLERANCE_S,
                    case: Sequence[str] = ("case_id",)) -> DataFrame:
    """Add isCaseTime: 1 on every row of a case at the reading time nearest its crash.

    Among a case's rows within ``tolerance_s`` whole seconds of the crash the
    smallest gap wins, then the earlier Time, then the smaller sensor_id; all
    rows of the case at the winning Time are flagged, on every sensor.  The
    window is partitioned by case only, so later per-(case, sensor) steps
    reuse its partitioning without another shuffle.  ``case`` names the columns
    that tell cases apart, here and in the steps after this one.
    """
    gap = F.abs(epoch_seconds("Time") - epoch_seconds("event_time"))
    candidate = F.when(gap <= F.lit(tolerance_s), F.struct(gap.alias("gap"), F.col("Time").alias("t"),
                                                           F.col("sensor_id").alias("s")))
    chosen = F.min(candidate).over(Window.partitionBy(*case))
    flag = F.coalesce((F.col("Time") == chosen["t"]).cast("int"), F.lit(0))
    return window.select("Time", "value", *case, "sensor_id", flag.alias("isCaseTime"))


def align_on_flag(flagged: DataFrame, case: Sequence[str] = ("case_id",)) -> DataFrame:
    """Rows of each (case, sensor) having a flagged row, with event_time = that row's Time.

    minute_diff = (Time - event_time) in whole seconds / 60.
    """
    flag_time = F.max(F.when(F.col("isCaseTime") == 1, F.col("Time"))).over(
        Window.partitionBy(*case, "sensor_id"))
    return (flagged.withColumn("event_time", flag_time)
            .filter(F.col("event_time").isNotNull())
            .select("Time", "value", *case, "sensor_id", "event_time",
                    minute_offset("Time", "event_time").alias("minute_diff")))


def align_on_case(window: DataFrame, flagged: DataFrame) -> DataFrame:
    """Rows of sensors outside the match, aligned on the flagged time that their case has among matched sensors."""
    times = flagged.filter(F.col("isCaseTime") == 1).groupBy("case_id").agg(F.max("Time").alias("event_time"))
    return (window.drop("event_time").join(times, "case_id")
            .select("Time", "value", "case_id", "sensor_id", "event_time",
                    minute_offset("Time", "event_time").alias("minute_diff")))


ASOF_BUCKET_SECONDS = 24 * 3600


def asof_before_after(pair_events: DataFrame, series: DataFrame,
                      bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Last reading strictly before and first strictly after each pair's crash time.

    ``pair_events`` has case_id, sensor_id, event_time (may be null);
    ``series`` has sensor_id, Time, value with one row per (sensor_id, Time).
    Looks over the sensor's whole history without meeting all of it:

    1. readings in the crash's own day bucket answer most look-ups;
    2. every (sensor, bucket) is summarised by its first and last reading,
       and a window over those summaries (one row per sensor-day, so a busy
       sensor costs no more than a quiet one) carries the last reading of
       the nearest earlier non-empty bucket and the first of the nearest
       later one.
    """
    ev = pair_events.withColumn("bucket", time_bucket("event_time", bucket_seconds))
    s = series.select("sensor_id", "Time", "value").withColumn("bucket", time_bucket("Time", bucket_seconds))
    reading = F.struct(F.col("Time").alias("t"), F.col("value").alias("v"))

    local = (ev.join(s, ["sensor_id", "bucket"])
             .groupBy("case_id", "sensor_id")
             .agg(F.max(F.when(F.col("Time") < F.col("event_time"), reading)).alias("lb"),
                  F.min(F.when(F.col("Time") > F.col("event_time"), reading)).alias("la")))

    summary = s.groupBy("sensor_id", "bucket").agg(F.max(reading).alias("last"), F.min(reading).alias("first"))
    wanted = ev.filter(F.col("bucket").isNotNull()).select("sensor_id", "bucket").distinct()
    days = (summary.join(wanted, ["sensor_id", "bucket"], "full"))
    # Both frames end just before the row, so each is one running value; a frame up to the end is recomputed per row.
    earlier = Window.partitionBy("sensor_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("sensor_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "sensor_id", "bucket",
        F.last("last", ignorenulls=True).over(earlier).alias("pb"),
        F.last("first", ignorenulls=True).over(later).alias("na"))

    out = (ev.join(local, ["case_id", "sensor_id"], "left")
           .join(days, ["sensor_id", "bucket"], "left"))
    before = F.coalesce(F.col("lb"), F.col("pb"))
    after = F.coalesce(F.col("la"), F.col("na"))
    return out.select("case_id", "sensor_id", "event_time",
                      before["t"].alias("time_before"), before["v"].alias("value_before"),
                      after["t"].alias("time_after"), after["v"].alias("value_after"))
