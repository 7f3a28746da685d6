"""The raw sensor feed: validation, de-duplication and the 5-minute grid.

The raw feed holds exact copies and later re-deliveries.  The curated table
keeps, per (sensor_id, ts), the row with the latest ``ingested_at``; ties go
to the greatest flow, then occupancy, then speed, with null lowest and NaN
above every number.  That is Spark's descending order with nulls last, and
the pick is the maximum of a total order -- associative, commutative and
idempotent -- which is why merging deliveries in any order or grouping, or
merging the same delivery twice, gives the same table.

The pick is ``row_number() == 1`` over (sensor_id, ts).  Where no partitioning
is asked for first, as in the curated table, Spark plans it with a partial group
limit before the shuffle, so each map task already keeps one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadimpact.functions.numeric import is_finite, is_nonfinite
from roadimpact.functions.timecols import five_minute_mark, time_bucket

READING_COLUMNS = ["sensor_id", "ts", "flow", "occupancy", "speed", "ingested_at"]

# Time buckets used to spread the feed over tasks and to join it with crash
# windows: 6 hours holds 72 grid steps, and a 3.5-hour crash window touches at
# most two buckets.
FEED_BUCKET_SECONDS = 6 * 3600


def winner_order() -> list[Column]:
    """Order of competing rows for one (sensor_id, ts); the first one wins."""
    return [F.col(c).desc_nulls_last() for c in ("ingested_at", "flow", "occupancy", "speed")]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (a group-limited row_number)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def keep_latest(raw: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per (sensor_id, ts): the latest delivery, ties by the values."""
    keys = ["sensor_id", "ts"] + list(extra_keys or [])
    return first_per_key(raw, keys, winner_order()).select(
        *keys, "flow", "occupancy", "speed", "ingested_at")


def curate_readings(raw: DataFrame) -> DataFrame:
    """The curated readings table: one current row per (sensor_id, ts)."""
    return keep_latest(raw.select(*READING_COLUMNS)).select(*READING_COLUMNS)


def readings_quarantine(raw: DataFrame) -> DataFrame:
    """One row per failed check of each raw row (a multiset, repeats kept).

    null_flow, nonfinite_flow, bad_occupancy (outside [0, 1] or not finite)
    and bad_speed (negative or not finite); nulls in occupancy and speed pass.
    """
    occ, spd, flow = F.col("occupancy"), F.col("speed"), F.col("flow")
    reasons = F.array(
        F.when(flow.isNull(), F.lit("null_flow")),
        F.when(is_nonfinite(flow), F.lit("nonfinite_flow")),
        F.when(occ.isNotNull() & (~is_finite(occ) | (occ < 0) | (occ > 1)), F.lit("bad_occupancy")),
        F.when(spd.isNotNull() & (~is_finite(spd) | (spd < 0)), F.lit("bad_speed")),
    )
    return raw.select("sensor_id", "ts", "ingested_at",
                      F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def clean_nonfinite(raw: DataFrame) -> DataFrame:
    """Rows whose flow, occupancy and speed are all present and finite."""
    return raw.filter(is_finite("flow") & is_finite("occupancy") & is_finite("speed"))


def five_minute_flow(raw: DataFrame, bucket_seconds: int = FEED_BUCKET_SECONDS,
                     keep_bucket: bool = False, wanted: DataFrame | None = None) -> DataFrame:
    """Flow per sensor on the 5-minute grid, from the raw feed.

    The feed is first reduced to its curated rows, then rows with a missing
    or non-finite flow are dropped and each ts moves to its nearest 5-minute
    mark: value = mean flow and n_samples = rows per (sensor_id, Time).

    Both steps group by keys that contain (sensor_id, bucket), where bucket
    is a fixed time bucket of the 5-minute mark.  The feed is hash partitioned
    on that pair once, so de-duplication, the grid aggregate and a later join
    on (sensor_id, bucket) share one shuffle of the raw feed.  Keying on the
    time bucket also splits a busy sensor's rows over many tasks.

    ``wanted`` restricts the grid to its (sensor_id, bucket) pairs before that
    shuffle.  All deliveries of a reading share its bucket, so the values kept
    are those of the whole grid.
    """
    keyed = (raw.select(*READING_COLUMNS)
             .withColumn("Time", five_minute_mark("ts"))
             .withColumn("bucket", time_bucket("Time", bucket_seconds)))
    if wanted is not None:
        keyed = keyed.join(wanted, ["sensor_id", "bucket"], "left_semi")
    latest = keep_latest(keyed.repartition("sensor_id", "bucket"), ["bucket", "Time"]).filter(is_finite("flow"))
    grid = (latest.groupBy("sensor_id", "bucket", "Time")
            .agg(F.avg("flow").alias("value"), F.count(F.lit(1)).alias("n_samples")))
    cols = ["sensor_id", "Time", "value", "n_samples"] + (["bucket"] if keep_bucket else [])
    return grid.select(*cols)


def grid_from_curated(curated: DataFrame) -> DataFrame:
    """The same 5-minute values from an already curated table."""
    return (curated.filter(is_finite("flow"))
            .withColumn("Time", five_minute_mark("ts"))
            .groupBy("sensor_id", "Time")
            .agg(F.avg("flow").alias("value"), F.count(F.lit(1)).alias("n_samples")))
