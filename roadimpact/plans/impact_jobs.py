"""Jobs measuring each crash's effect on its matched sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact.operators import align, crashes, impact, readings, spatial, typical, windows
from roadimpact.plans import inputs
from roadimpact.plans.outputs import published


def crash_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched sensor's 5-minute series from 30 minutes before to 3 hours after its crash."""
    return published(inputs.window_rows(spark, data_dir), "crash-window")


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rows per crash-sensor pair, before and after the crash."""
    return windows.window_counts(inputs.window_rows(spark, data_dir))


def time_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window row labelled before, at or after its crash."""
    return windows.time_relation(inputs.window_rows(spark, data_dir))


def crash_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rows with the reading time nearest each crash (within 150 s) flagged."""
    return published(inputs.flagged_rows(spark, data_dir), "crash-time-flag", csv=True, one_file=True)


def event_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rows of flagged pairs with their minute offset from the flagged time."""
    return inputs.aligned_rows(spark, data_dir)


def impact_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean traffic 0..30 minutes after minus 30..5 minutes before, per crash and sensor."""
    return published(inputs.deltas(spark, data_dir), "impact-delta", csv=True)


def impact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean traffic at each minute offset over all crashes and sensors."""
    return published(impact.impact_profile(inputs.aligned_rows(spark, data_dir)), "impact-profile", csv=True)


def recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """First minute after each crash at which traffic is within 10 % of its pre-crash mean."""
    return published(inputs.recoveries(spark, data_dir), "recovery-time", csv=True)


def impact_top_negative(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n crash-sensor pairs with the largest traffic drops."""
    return impact.top_negative(inputs.deltas(spark, data_dir), n)


def delta_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the crash deltas."""
    return impact.equal_width_histogram(spark, inputs.stored(spark, inputs.deltas(spark, data_dir).select("delta_value")),
                                        "delta_value", bins)


def recovery_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the recovery times."""
    return impact.equal_width_histogram(spark, inputs.stored(spark, inputs.recoveries(spark, data_dir).select("ttr_minutes")),
                                        "ttr_minutes", bins)


def delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the crash deltas."""
    return impact.approx_quantiles(inputs.deltas(spark, data_dir), "delta_value")


def recovery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the recovery times."""
    return impact.approx_quantiles(inputs.recoveries(spark, data_dir), "ttr_minutes")


def sensor_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: affected crashes, mean and worst delta, recoveries and mean recovery time."""
    return impact.sensor_impact_summary(inputs.pair_impact(spark, data_dir))


def impact_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact and recovery by weather and lighting of the crash."""
    t = inputs.load(spark, data_dir)
    conditions = crashes.case_attributes(t["collisions"], ["weather_1", "lighting"])
    return impact.impact_by_condition(inputs.pair_impact(spark, data_dir), conditions)


def impact_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact and recovery by band of the sensor's distance upstream of the crash."""
    return impact.impact_by_distance(inputs.pair_impact(spark, data_dir), inputs.matched_pairs(spark, data_dir))


def impact_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact and recovery by collision severity of the crash."""
    t = inputs.load(spark, data_dir)
    severity = crashes.case_attributes(t["collisions"], ["collision_severity", "party_count"])
    return impact.impact_by_severity(inputs.pair_impact(spark, data_dir), severity)


def impact_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact and recovery by hour of day of the crash."""
    events = crashes.crash_events(inputs.load(spark, data_dir)["collisions"])
    return impact.impact_by_hour(inputs.pair_impact(spark, data_dir), events)


def impact_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact and recovery by day of the week of the crash."""
    events = crashes.crash_events(inputs.load(spark, data_dir)["collisions"])
    return impact.impact_by_weekday(inputs.pair_impact(spark, data_dir), events)


def recovery_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of crash-sensor pairs not yet recovered at each minute after the crash."""
    return impact.recovery_survival(inputs.pair_impact(spark, data_dir))


def crash_lost_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles lost after each crash against the typical traffic of its sensors."""
    grid, window, _ = inputs.history(spark, data_dir, matched_only=True)
    return typical.lost_traffic(window, typical.typical_values(grid, window))


def traffic_disruptions(spark: SparkSession, data_dir: str, min_readings: int = 3) -> DataFrame:
    """Sustained traffic drops in the whole feed, and how many reported crashes could explain each."""
    t = inputs.load(spark, data_dir)
    grid, window, _ = inputs.history(spark, data_dir, matched_only=False)
    found = inputs.stored(spark, typical.disruptions(grid, typical.typical_values(grid, window), min_readings))
    events = crashes.crash_events(t["collisions"]).select("case_id", "event_time")
    pairs = spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"])
    return typical.with_crashes(found, pairs.select("case_id", pairs["ID"].alias("sensor_id")).join(events, "case_id"))


def crash_queue_reach(spark: SparkSession, data_dir: str, max_m: float = 4000.0) -> DataFrame:
    """How far upstream each crash slowed traffic, and when the slowed stretch had recovered."""
    pairs = inputs.stored(spark, inputs.matched_pairs(spark, data_dir, max_m))
    flagged = align.flag_crash_time(inputs.window_rows(spark, data_dir, pairs))
    return impact.queue_reach(impact.pair_impact(align.align_on_flag(flagged)), pairs)


def crash_net_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crash's effect upstream, less the change on the opposite carriageway at the same time."""
    t = inputs.load(spark, data_dir)
    sides = [match(t["collisions"], t["sensor_meta"]).select("case_id", "ID", F.lit(upstream).alias("upstream"))
             for match, upstream in ((spatial.match_crashes_to_sensors, True), (spatial.opposite_sensors, False))]
    pairs = inputs.stored(spark, sides[0].unionByName(sides[1]))
    # Both sides are cut from the feed in one go, and told apart again by their pairs.
    window = inputs.stored(spark, inputs.window_rows(spark, data_dir, pairs).join(
        pairs.withColumnRenamed("ID", "sensor_id"), ["case_id", "sensor_id"]))
    flagged = align.flag_crash_time(window.where("upstream"))
    across = align.align_on_case(window.where("not upstream"), flagged)
    return impact.net_effect(impact.pair_impact(align.align_on_flag(flagged)), impact.pair_impact(across))


def crash_risk_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether crashes happen more often in heavy traffic than such traffic does."""
    t = inputs.load(spark, data_dir)
    pairs = spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"])
    events = crashes.crash_events(t["collisions"]).where("event_time is not null").select("case_id", "event_time")
    pair_events = pairs.select("case_id", pairs["ID"].alias("sensor_id")).join(events, "case_id")
    return typical.risk_by_level(readings.five_minute_flow(t["detector_readings"]), pair_events)


def asof_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched pair: last reading before and first after the crash over the whole history."""
    t = inputs.load(spark, data_dir)
    pairs = spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"])
    events = crashes.crash_events(t["collisions"]).select("case_id", "event_time")
    pair_events = (pairs.select("case_id", pairs["ID"].alias("sensor_id"))
                   .join(events, "case_id", "left"))
    matched = pair_events.select("sensor_id").distinct()
    grid = readings.five_minute_flow(t["detector_readings"].join(matched, "sensor_id", "left_semi"))
    return align.asof_before_after(pair_events, grid)
