"""Crash windows: each matched sensor's series from 30 minutes before to 3 hours after.

An equi join on the sensor alone would meet every event of a sensor with the
sensor's whole history.  Here readings carry one fixed time bucket each and
events are copied to the (at most two) buckets their window touches, so the
join key is (sensor_id, bucket) and the exact closed range is tested on the
few candidates.  The busy sensor's history is split across its buckets too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.functions.timecols import add_seconds, relation_to, time_bucket
from roadimpact.operators.crashes import usable_events
from roadimpact.operators.readings import FEED_BUCKET_SECONDS

WINDOW_BEFORE_S = 30 * 60
WINDOW_AFTER_S = 3 * 3600


def pair_events(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """(case_id, sensor_id, event_time) of each matched pair whose crash is usable."""
    return (pairs.select("case_id", F.col("ID").alias("sensor_id"))
            .join(usable_events(events).select("case_id", "event_time"), "case_id"))


def crash_window(pairs: DataFrame, events: DataFrame, series: DataFrame,
                 before_s: int = WINDOW_BEFORE_S, after_s: int = WINDOW_AFTER_S,
                 bucket_seconds: int = FEED_BUCKET_SECONDS) -> DataFrame:
    """Rows (Time, value, case_id, sensor_id, event_time) of each pair's window.

    ``series`` has sensor_id, Time and value (and optionally ``bucket`` of the
    same width, as ``five_minute_flow(keep_bucket=True)`` gives).  Both ends of
    the window are included.
    """
    return crash_window_from_events(pair_events(pairs, events), series, before_s, after_s, bucket_seconds)


def with_buckets(pair_evts: DataFrame, before_s: int = WINDOW_BEFORE_S, after_s: int = WINDOW_AFTER_S,
                 bucket_seconds: int = FEED_BUCKET_SECONDS) -> DataFrame:
    """Each pair with its window's ends ``lo`` and ``hi``, once per time bucket the window touches."""
    ev = (pair_evts
          .withColumn("lo", add_seconds("event_time", -before_s))
          .withColumn("hi", add_seconds("event_time", after_s)))
    return ev.withColumn("bucket", F.explode(F.sequence(time_bucket("lo", bucket_seconds),
                                                        time_bucket("hi", bucket_seconds))))


def crash_window_from_events(pair_evts: DataFrame, series: DataFrame,
                             before_s: int = WINDOW_BEFORE_S, after_s: int = WINDOW_AFTER_S,
                             bucket_seconds: int = FEED_BUCKET_SECONDS) -> DataFrame:
    """Window rows of (case_id, sensor_id, event_time) pairs of usable crashes."""
    if "bucket" not in series.columns:
        series = series.withColumn("bucket", time_bucket("Time", bucket_seconds))
    ev = with_buckets(pair_evts, before_s, after_s, bucket_seconds)
    joined = series.select("sensor_id", "bucket", "Time", "value").join(ev, ["sensor_id", "bucket"])
    return (joined.filter((F.col("Time") >= F.col("lo")) & (F.col("Time") <= F.col("hi")))
            .select("Time", "value", "case_id", "sensor_id", "event_time"))


def window_counts(window: DataFrame) -> DataFrame:
    """Per pair: rows, rows before and at-or-after the crash, first and last Time."""
    before = F.col("Time") < F.col("event_time")
    return (window.groupBy("case_id", "sensor_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(before, F.lit(1))).alias("n_before"),
                 F.count(F.when(~before, F.lit(1))).alias("n_after"),
                 F.min("Time").alias("first_time"), F.max("Time").alias("last_time")))


def time_relation(window: DataFrame) -> DataFrame:
    """Each window row labelled before, collision (same time) or after its crash."""
    return window.select("case_id", "sensor_id", "Time",
                         relation_to("Time", "event_time").alias("relation"))
