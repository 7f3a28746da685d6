"""Crash impacts as they were known on each day, with every revision on record.

Readings arrive late or are delivered again, so a published crash delta may
change for days.  A day's state is what the crash impact job gives for the
readings delivered by the end of that day.  Only cases whose windows got
readings on a day can change then, so only those are worked out again.

Several days can be worked through in one run: each case then stands once for
each day that touched it, with the readings known by then.  A first run catches
up with the whole feed that way, later ones take a day each.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadimpact import schemas
from roadimpact.functions.numeric import is_finite
from roadimpact.functions.timecols import five_minute_mark, ntz_literal, time_bucket
from roadimpact.operators import align, impact, readings, spatial, windows
from roadimpact.plans import inputs
from roadimpact.session import new_work_dir
from roadimpact.sources.keyed_log import KeyedLog
from roadimpact.sources.tables import read_or_empty

PAIR = ["case_id", "sensor_id"]
#: Smaller moves of a delta are rounding, not revisions.
TOLERANCE = 1e-6
#: A delta depends on no reading later than this after its crash: the flagged time, and the minutes averaged from it on.
AFTER_S = align.FLAG_TOLERANCE_S + int(60 * impact.POST_RANGE[1])


class ImpactRevisions:
    """The current deltas and the log of their revisions, both stored below ``path``.

    Working through a day again, at any later time, leaves both as they are.
    """

    def __init__(self, spark: SparkSession, path: str, pair_events: DataFrame):
        self.spark = spark
        self.pair_events = pair_events
        self.log_path = f"{path}/revisions"
        self.states = KeyedLog(spark, f"{path}/deltas", schemas.IMPACT_REVISIONS, PAIR,
                               lambda: [F.col("day").desc()], "day")

    def current(self) -> DataFrame:
        """The latest delta of every pair that has one."""
        return self.states.current().filter("delta_value is not null").select(*PAIR, "delta_value")

    def log(self) -> DataFrame:
        """One row per pair and day on which its delta appeared, moved or went."""
        return read_or_empty(self.spark, self.log_path, schemas.IMPACT_REVISIONS).select(*schemas.IMPACT_REVISIONS.names)

    def process(self, feed: DataFrame, first: date, last: date | None = None) -> None:
        """Takes in the readings delivered from ``first`` to ``last``, by default on ``first`` alone.

        ``feed`` also holds the readings delivered before.
        """
        known = feed.filter(F.col("ingested_at") < ntz_literal(f"{(last or first) + timedelta(days=1)} 00:00:00"))
        new = known.filter(F.col("ingested_at") >= ntz_literal(f"{first} 00:00:00"))
        touched = inputs.stored(self.spark, deliveries(new, self.pair_events)
                                .select("case_id", F.to_date("value.ingested_at").alias("day")).distinct())
        cases = touched.select("case_id").distinct()
        pair_events = self.pair_events.join(cases, "case_id", "left_semi")
        found = deltas_by_day(deliveries(known, pair_events), touched)
        now = (pair_events.join(touched, "case_id").join(found, [*PAIR, "day"], "left")
               .select(*PAIR, "day", F.lit(None).cast("int").alias("revision"), "delta_value"))
        earlier = self.states.log().filter(F.col("day") < F.lit(first)).join(cases, "case_id", "left_semi")
        before = readings.first_per_key(earlier, PAIR, [F.col("day").desc()])
        states = inputs.stored(self.spark, revised(before.unionByName(now)).filter(F.col("day") >= F.lit(first)))
        self.states.merge_batches(states, "day")
        (states.filter("changed").drop("changed").repartitionByRange("day", "case_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.log_path))


def deliveries(feed: DataFrame, pair_events: DataFrame) -> DataFrame:
    """The readings that deltas depend on, by pair, every delivery kept; ``value`` holds it whole.

    The sensors' time buckets with crashes are stored first.  They are few, so the
    rest of the feed can be left out before any of it is shuffled.
    """
    spark = feed.sparkSession
    buckets = windows.with_buckets(pair_events, after_s=AFTER_S)
    path = new_work_dir(spark, "crash-buckets")
    buckets.select("sensor_id", "bucket").distinct().write.parquet(path)
    series = (inputs.near_windows(feed, buckets)
              .select("sensor_id", five_minute_mark("ts").alias("Time"),
                      F.struct("ts", "flow", "occupancy", "speed", "ingested_at").alias("value"))
              .withColumn("bucket", time_bucket("Time", readings.FEED_BUCKET_SECONDS))
              .join(spark.read.parquet(path), ["sensor_id", "bucket"], "left_semi"))
    return windows.crash_window_from_events(pair_events, series, after_s=AFTER_S)


def deltas_by_day(delivered: DataFrame, touched: DataFrame) -> DataFrame:
    """``case_id, sensor_id, day, delta_value`` for each (case_id, day) of ``touched``, from what had arrived by then.

    A case on a day takes the place of the case in the impact steps.  The
    readings are shuffled by case once and only then repeated for its days, so
    what is shuffled doesn't grow with the number of days.
    """
    case = ["case_id", "day"]
    rows = (delivered.select(*PAIR, "event_time", "Time", "value.*").repartition("case_id")
            .join(touched, "case_id").filter(F.to_date("ingested_at") <= F.col("day")))
    latest = readings.first_per_key(rows, [*case, "sensor_id", "ts"], readings.winner_order()).filter(is_finite("flow"))
    window = latest.groupBy(*case, "sensor_id", "event_time", "Time").agg(F.avg("flow").alias("value"))
    aligned = align.align_on_flag(align.flag_crash_time(window, case=case), case)
    return (impact.impact_delta(impact.pair_impact(aligned, case=case), case)
            .select(*PAIR, "day", "delta_value"))


def revised(states: DataFrame) -> DataFrame:
    """Tells which states differ from the pair's one before, and numbers the revisions.

    A state that has a ``revision`` already starts the count.  Pairs are left out
    until they have a delta.
    """
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    delta, was = F.col("delta_value"), F.lag("delta_value").over(by_day)
    changed = (F.when(delta.isNull() | was.isNull(), delta.isNull() != was.isNull())
               .otherwise(F.abs(delta - was) > TOLERANCE))
    count = F.sum(F.coalesce("revision", F.col("changed").cast("int"))).over(by_day).cast("int")
    return states.withColumn("changed", changed).withColumn("revision", count).filter("revision > 0")


def impact_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     first: date | None = None, last: date | None = None) -> DataFrame:
    """Updates the crash deltas in ``out_dir`` by delivery day and returns all their revisions.

    Without ``first`` and ``last``, every day of the feed is worked through.
    """
    t = inputs.load(spark, data_dir)
    pairs = spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"])
    store = ImpactRevisions(spark, out_dir or new_work_dir(spark, "impact-revisions"),
                            inputs.stored_pair_events(spark, t["collisions"], pairs))
    feed = t["detector_readings"]
    days = feed.agg(F.to_date(F.min("ingested_at")), F.to_date(F.max("ingested_at"))).first()
    if days[0] is not None:
        store.process(feed, first or days[0], last or days[1])
    return store.log()
