"""Crash impact measures on aligned rows: deltas, profile, recovery, rankings, distributions.

``pair_impact`` computes, in one pass over rows already partitioned by case,
everything per (case, sensor) that the delta and recovery tables need; the
two tables are filters of it, and the per-sensor and per-condition summaries
read it directly instead of joining the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadimpact.functions.numeric import is_finite

PRE_RANGE = (-30.0, -5.0)
POST_RANGE = (0.0, 30.0)
RECOVERY_TOLERANCE = 0.1


def pair_impact(aligned: DataFrame, pre: tuple[float, float] = PRE_RANGE,
                post: tuple[float, float] = POST_RANGE,
                tolerance: float = RECOVERY_TOLERANCE, case: Sequence[str] = ("case_id",)) -> DataFrame:
    """Per (case_id, sensor_id): pre/post row counts and means, and recovery minute.

    pre_mean / post_mean average the non-null values with minute_diff in the
    closed ranges.  ttr_minutes is the smallest minute_diff > 0 whose value
    lies within (1 +- tolerance) * pre_mean, closed.
    """
    md, v = F.col("minute_diff"), F.col("value")
    in_pre = md.between(F.lit(pre[0]), F.lit(pre[1]))
    in_post = md.between(F.lit(post[0]), F.lit(post[1]))
    pair = Window.partitionBy(*case, "sensor_id")
    with_pre = aligned.withColumn("pre_mean", F.avg(F.when(in_pre, v)).over(pair))
    pm = F.col("pre_mean")
    recovered = (md > F.lit(0.0)) & (v >= F.lit(1.0 - tolerance) * pm) & (v <= F.lit(1.0 + tolerance) * pm)
    return (with_pre.groupBy(*case, "sensor_id")
            .agg(F.count(F.when(in_pre, F.lit(1))).alias("n_pre"),
                 F.count(F.when(in_post, F.lit(1))).alias("n_post"),
                 F.first("pre_mean").alias("pre_mean"),
                 F.avg(F.when(in_post, v)).alias("post_mean"),
                 F.min(F.when(recovered, md)).alias("ttr_minutes")))


def impact_delta(impact: DataFrame, case: Sequence[str] = ("case_id",)) -> DataFrame:
    """Pairs with rows before and after: pre_mean, post_mean, delta_value = post - pre."""
    return (impact.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0))
            .select(*case, "sensor_id", "pre_mean", "post_mean",
                    (F.col("post_mean") - F.col("pre_mean")).alias("delta_value")))


def recovery_time(impact: DataFrame) -> DataFrame:
    """Pairs whose traffic came back near the pre-crash mean: first minute it did."""
    return (impact.filter((F.col("n_pre") > 0) & F.col("ttr_minutes").isNotNull())
            .select("case_id", "sensor_id", "pre_mean", "ttr_minutes"))


def queue_reach(impact: DataFrame, pairs: DataFrame, tolerance: float = RECOVERY_TOLERANCE) -> DataFrame:
    """Per case: how far upstream sensors in a row were slowed, and when all of them had recovered.

    A sensor is slowed when its traffic after the crash lies below the recovery
    band.  The queue runs from the nearest sensor up to the first that isn't slowed;
    sensors whose effect can't be measured are passed over.  ``clear_minutes`` is
    null without a queue, or when part of it never recovered.
    """
    place = F.struct("distance_m", "sensor_id")
    slowed = F.col("post_mean") < F.lit(1.0 - tolerance) * F.col("pre_mean")
    measured = (impact.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0))
                .join(pairs.select("case_id", F.col("ID").alias("sensor_id"), "distance_m"), ["case_id", "sensor_id"]))
    free = F.min(F.when(~slowed, place)).over(Window.partitionBy("case_id"))
    queued = F.col("free").isNull() | (place < F.col("free"))
    n_queue = F.count(F.when(queued, F.lit(1)))
    cleared = F.count(F.when(queued, F.col("ttr_minutes"))) == n_queue
    return (measured.withColumn("free", free).groupBy("case_id")
            .agg(F.count(F.lit(1)).alias("n_sensors"), n_queue.alias("n_queue"),
                 F.coalesce(F.max(F.when(queued, F.col("distance_m"))), F.lit(0.0)).alias("reach_m"),
                 F.when(cleared, F.max(F.when(queued, F.col("ttr_minutes")))).alias("clear_minutes")))


def net_effect(upstream: DataFrame, opposite: DataFrame) -> DataFrame:
    """Per case with both: mean change upstream minus mean change on the opposite carriageway, sensors weighing alike."""
    delta = F.col("post_mean") - F.col("pre_mean")

    def side(impact: DataFrame, name: str) -> DataFrame:
        return (impact.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0)).groupBy("case_id")
                .agg(F.count(F.lit(1)).alias(f"n_{name}"), F.avg(delta).alias(f"{name}_delta")))

    return (side(upstream, "upstream").join(side(opposite, "opposite"), "case_id")
            .select("case_id", "n_upstream", "n_opposite", "upstream_delta", "opposite_delta",
                    (F.col("upstream_delta") - F.col("opposite_delta")).alias("net_effect")))


def impact_profile(aligned: DataFrame) -> DataFrame:
    """Mean value at each minute offset over all crashes and sensors, ascending."""
    return (aligned.groupBy("minute_diff").agg(F.avg("value").alias("avg_value"))
            .orderBy("minute_diff"))


def top_negative(delta: DataFrame, n: int = 20) -> DataFrame:
    """The n largest drops: smallest delta_value first, ties by case_id then sensor_id."""
    order = [F.col("delta_value").asc(), F.col("case_id").asc(), F.col("sensor_id").asc()]
    top = delta.filter(F.col("delta_value").isNotNull()).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "case_id", "sensor_id", "delta_value",
        F.concat_ws("_", F.col("case_id").cast("string"), F.col("sensor_id").cast("string")).alias("label"))


def equal_width_histogram(spark: SparkSession, values: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts of finite values in ``bins`` equal-width bins between their min and max.

    The last bin is closed on the right; when min = max the range becomes
    v - 0.5 .. v + 0.5.  Every bin 1..bins has a row (count 0 when empty);
    no rows when there is no value.  Runs one small job for min and max.
    """
    v = values.select(F.col(column).alias("v")).filter(is_finite("v"))
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + F.lit(1), F.lit(bins)).cast("int")
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    axis = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (axis.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - F.lit(1)).cast("double") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


DEFAULT_PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_quantiles(values: DataFrame, column: str,
                     probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy) of the finite values."""
    probs = [float(p) for p in probabilities]
    q = F.percentile_approx(F.col(column), F.array(*[F.lit(p) for p in probs]), accuracy)
    one = values.filter(is_finite(column)).agg(q.alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("qs").alias("q"))
    return (one.filter(F.col("qs").isNotNull())
            .select(F.explode(pairs).alias("r")).select(F.col("r.p").alias("p"), F.col("r.q").alias("q")))


def sensor_impact_summary(impact: DataFrame) -> DataFrame:
    """Per sensor: crashes with a delta, mean and smallest delta, recoveries, mean recovery."""
    delta = F.col("post_mean") - F.col("pre_mean")
    return (impact.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0))
            .groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("n_cases"), F.avg(delta).alias("mean_delta"),
                 F.min(delta).alias("min_delta"), F.count("ttr_minutes").alias("n_recovered"),
                 F.avg("ttr_minutes").alias("mean_ttr")))


def impact_by_condition(impact: DataFrame, conditions: DataFrame) -> DataFrame:
    """Delta and recovery summary per (weather_1, lighting) of the crashes, null a group of its own."""
    delta = F.col("post_mean") - F.col("pre_mean")
    return (impact.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0))
            .join(conditions.select("case_id", "weather_1", "lighting"), "case_id")
            .groupBy("weather_1", "lighting")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(delta).alias("mean_delta"),
                 F.count("ttr_minutes").alias("n_recovered"), F.avg("ttr_minutes").alias("mean_ttr")))


# Upper edges, in metres, of the distance bands of impact_by_distance.
DISTANCE_BAND_EDGES_M = (100.0, 250.0, 500.0)


def distance_band(distance, edges: tuple[float, ...] = DISTANCE_BAND_EDGES_M) -> Column:
    """Band label of a distance: "0-100 m", "100-250 m", ..., beyond the last edge "over 500 m"."""
    d = F.col(distance) if isinstance(distance, str) else distance
    lows = (0.0,) + tuple(edges[:-1])
    label = F.lit(f"over {edges[-1]:g} m")
    for lo, hi in reversed(list(zip(lows, edges))):
        label = F.when(d <= F.lit(hi), F.lit(f"{lo:g}-{hi:g} m")).otherwise(label)
    return F.when(d.isNotNull(), label)


def impact_by_distance(impact: DataFrame, pairs: DataFrame,
                       edges: tuple[float, ...] = DISTANCE_BAND_EDGES_M) -> DataFrame:
    """Delta and recovery summary per band of the sensor's distance from its crash.

    Shows how the effect of a crash fades with distance upstream.  Pairs are
    those with rows before and after the crash, as in impact_delta.
    """
    delta = F.col("post_mean") - F.col("pre_mean")
    dist = pairs.select("case_id", F.col("ID").alias("sensor_id"), "distance_m")
    return (impact.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0))
            .join(dist, ["case_id", "sensor_id"])
            .groupBy(distance_band("distance_m", edges).alias("distance_band"))
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("distance_m").alias("mean_distance_m"),
                 F.avg(delta).alias("mean_delta"), F.count("ttr_minutes").alias("n_recovered"),
                 F.avg("ttr_minutes").alias("mean_ttr")))


def impact_by_severity(impact: DataFrame, severity: DataFrame) -> DataFrame:
    """Delta and recovery summary per collision_severity of the crashes, null a group of its own.

    Asks whether worse crashes cost more traffic and take longer to clear.
    """
    delta = F.col("post_mean") - F.col("pre_mean")
    return (impact.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0))
            .join(severity.select("case_id", "collision_severity", "party_count"), "case_id")
            .groupBy("collision_severity")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.countDistinct("case_id").alias("n_cases"),
                 F.avg("party_count").alias("mean_party_count"), F.avg(delta).alias("mean_delta"),
                 F.count("ttr_minutes").alias("n_recovered"), F.avg("ttr_minutes").alias("mean_ttr")))


def impact_by_hour(impact: DataFrame, events: DataFrame) -> DataFrame:
    """Delta and recovery summary per hour of day (0-23) of the crash time.

    Compares crashes in peak and off-peak traffic.
    """
    delta = F.col("post_mean") - F.col("pre_mean")
    hours = events.select("case_id", F.hour("event_time").alias("crash_hour"))
    return (impact.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0))
            .join(hours, "case_id")
            .groupBy("crash_hour")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.countDistinct("case_id").alias("n_cases"),
                 F.avg(delta).alias("mean_delta"), F.count("ttr_minutes").alias("n_recovered"),
                 F.avg("ttr_minutes").alias("mean_ttr")))


def impact_by_weekday(impact: DataFrame, events: DataFrame) -> DataFrame:
    """Delta and recovery summary per day of the week of the crash time, 1 = Monday .. 7 = Sunday."""
    delta = F.col("post_mean") - F.col("pre_mean")
    days = events.select("case_id", (F.weekday("event_time") + 1).alias("weekday"))
    return (impact.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0))
            .join(days, "case_id")
            .groupBy("weekday")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.countDistinct("case_id").alias("n_cases"),
                 F.avg(delta).alias("mean_delta"), F.count("ttr_minutes").alias("n_recovered"),
                 F.avg("ttr_minutes").alias("mean_ttr")))


def recovery_survival(impact: DataFrame, last_minute: int = 180) -> DataFrame:
    """Share of pairs not yet recovered at each minute 0..``last_minute`` after the crash.

    Counts every pair whose recovery can be judged, also those that never
    recover: they stay unrecovered to the last minute.
    """
    pairs = impact.filter(F.col("n_pre") > 0)
    never = F.lit(last_minute + 1)
    # One row per minute and one for all that recover later or never, so the ordered sums below see few rows.
    at = (pairs.groupBy(F.coalesce(F.least(F.ceil("ttr_minutes"), never), never).cast("int").alias("minute"))
          .agg(F.count(F.lit(1)).alias("n")))
    minutes = pairs.sparkSession.range(last_minute + 1).select(F.col("id").cast("int").alias("minute"),
                                                               F.lit(0).cast("long").alias("n"))
    later = Window.orderBy("minute").rowsBetween(1, Window.unboundedFollowing)
    everyone = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (at.unionByName(minutes).groupBy("minute").agg(F.sum("n").alias("n"))
            .select("minute", F.sum("n").over(everyone).alias("n_pairs"),
                    F.coalesce(F.sum("n").over(later), F.lit(0)).alias("n_unrecovered"))
            .filter((F.col("minute") <= last_minute) & (F.col("n_pairs") > 0))
            .withColumn("share", F.col("n_unrecovered") / F.col("n_pairs")))
