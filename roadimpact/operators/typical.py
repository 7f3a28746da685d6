"""Typical traffic of each sensor, and how crashes and other disruptions depart from it.

The typical value of a sensor for a weekday and clock time is the mean of its
5-minute readings then, over the whole feed, without readings inside any crash's
window.  Against it a quiet evening isn't mistaken for the effect of a crash, nor
is a rush hour for a recovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadimpact.functions.timecols import add_seconds, epoch_micros, epoch_seconds, from_epoch_seconds, time_bucket
from roadimpact.operators.impact import RECOVERY_TOLERANCE

STEP_SECONDS = 300
DAY_SECONDS = 86_400
SLOT = ["sensor_id", "weekday", "clock"]


def with_slot(readings: DataFrame) -> DataFrame:
    """Readings with their ``weekday`` and their ``clock`` time in seconds after midnight."""
    return (readings.withColumn("weekday", F.weekday("Time"))
            .withColumn("clock", epoch_seconds("Time") % F.lit(DAY_SECONDS)))


def typical_values(grid: DataFrame, window: DataFrame) -> DataFrame:
    """``typical`` per sensor, weekday and clock time, from readings outside all crash windows."""
    disturbed = window.select("sensor_id", "Time").distinct()
    return (with_slot(grid.join(disturbed, ["sensor_id", "Time"], "left_anti"))
            .groupBy(*SLOT).agg(F.avg("value").alias("typical")))


def lost_traffic(window: DataFrame, typical: DataFrame) -> DataFrame:
    """Per case and sensor: traffic from the crash on, the typical traffic of those times, and what was lost.

    Readings at times without a typical value don't count.  ``lost_flow`` is
    negative where traffic was above typical.
    """
    after = with_slot(window.filter(F.col("Time") >= F.col("event_time")))
    return (after.join(typical, SLOT).groupBy("case_id", "sensor_id")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("value").alias("actual_flow"),
                 F.sum("typical").alias("typical_flow"))
            .withColumn("lost_flow", F.col("typical_flow") - F.col("actual_flow")))


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Runs of successive marks within each group of ``keys``, joined from rows that are runs themselves."""
    order = Window.partitionBy(*keys).orderBy("start_time")
    opens = (F.lag("end_time").over(order).isNull()
             | (F.lag("end_time").over(order) != add_seconds("start_time", -STEP_SECONDS)))
    return (rows.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(order))
            .groupBy(*keys, "run")
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("n_readings").alias("n_readings"), F.sum("lost_flow").alias("lost_flow"))
            .drop("run"))


def disruptions(grid: DataFrame, typical: DataFrame, min_readings: int = 3,
                tolerance: float = RECOVERY_TOLERANCE) -> DataFrame:
    """Longest runs of at least ``min_readings`` successive readings below the band around typical traffic.

    Runs are found within each sensor's days first and then joined over midnight,
    so no task sorts a sensor's whole history.
    """
    low = (with_slot(grid).join(typical, SLOT)
           .filter((F.col("typical") > 0) & (F.col("value") < F.lit(1.0 - tolerance) * F.col("typical")))
           .select("sensor_id", time_bucket("Time", DAY_SECONDS).alias("day"), F.col("Time").alias("start_time"),
                   F.col("Time").alias("end_time"), F.lit(1).cast("long").alias("n_readings"),
                   (F.col("typical") - F.col("value")).alias("lost_flow")))
    return (_runs(_runs(low, ["sensor_id", "day"]).drop("day"), ["sensor_id"])
            .filter(F.col("n_readings") >= min_readings))


def with_crashes(found: DataFrame, pair_events: DataFrame, before_s: int = 3 * 3600) -> DataFrame:
    """Disruptions with ``n_crashes``: crashes matched to the sensor from ``before_s`` before the start to the end."""
    since = add_seconds("start_time", -before_s)
    buckets = F.explode(F.sequence(time_bucket(since, DAY_SECONDS), time_bucket("end_time", DAY_SECONDS)))
    crashes = pair_events.withColumn("bucket", time_bucket("event_time", DAY_SECONDS))
    counts = (found.select("sensor_id", "start_time", "end_time", buckets.alias("bucket"))
              .join(crashes, ["sensor_id", "bucket"])
              .filter((F.col("event_time") >= since) & (F.col("event_time") <= F.col("end_time")))
              .groupBy("sensor_id", "start_time").agg(F.count_distinct("case_id").alias("n_crashes")))
    return (found.join(counts, ["sensor_id", "start_time"], "left")
            .withColumn("n_crashes", F.coalesce("n_crashes", F.lit(0).cast("long"))))


def risk_by_level(grid: DataFrame, pair_events: DataFrame, levels: int = 10) -> DataFrame:
    """How often crashes follow readings of each traffic level, against how often such readings occur.

    A reading's level is the share of its sensor's readings with a smaller value,
    in ``levels`` steps from 0.  A crash counts for the last reading before it at
    each matched sensor, if that is at most one step old.  ``rel_risk`` 1 is as often
    as by chance.
    """
    sensor = Window.partitionBy("sensor_id")
    smaller = F.rank().over(sensor.orderBy("value")) - 1
    # Times lie on 5-minute marks, so only the last mark before the crash can be recent enough.
    mark = from_epoch_seconds(F.floor((epoch_micros("event_time") - 1) / F.lit(STEP_SECONDS * 1_000_000)) * STEP_SECONDS)
    followed = pair_events.select("sensor_id", mark.alias("Time")).groupBy("sensor_id", "Time").agg(
        F.count(F.lit(1)).alias("crashes"))
    everything = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (grid.withColumn("level", F.floor(smaller * levels / F.count(F.lit(1)).over(sensor)).cast("int"))
            .join(followed, ["sensor_id", "Time"], "left").groupBy("level")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.coalesce(F.sum("crashes"), F.lit(0)).alias("n_pairs"))
            .withColumn("pairs", F.sum("n_pairs").over(everything))
            .withColumn("readings", F.sum("n_readings").over(everything))
            .select("level", "n_readings", "n_pairs",
                    F.when(F.col("pairs") > 0, (F.col("n_pairs") / F.col("pairs"))
                           / (F.col("n_readings") / F.col("readings"))).alias("rel_risk")))
