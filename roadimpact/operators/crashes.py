"""Crash reports: one validated event per case, and the reports that fail checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.functions.geo import DIRECTION_WORDS
from roadimpact.functions.timecols import USABLE_CRASH_FLOOR, event_time_from_text, ntz_literal


def distinct_reports(collisions: DataFrame) -> DataFrame:
    """One report per case_id.

    Reports that share a case_id are re-exported copies of one report, so a
    keyed de-duplication (hash aggregate on one key) is enough; no full-row
    comparison is needed.
    """
    return collisions.dropDuplicates(["case_id"])


def _place_columns(lat: str = "latitude", lng: str = "longitude"):
    missing = (F.col(lat).isNull() | F.col(lng).isNull()
               | ((F.col(lat) == F.lit(0.0)) & (F.col(lng) == F.lit(0.0))))
    return missing, F.when(~missing, F.col(lat)), F.when(~missing, F.col(lng))


def crash_events(collisions: DataFrame) -> DataFrame:
    """One event row per case: case_id, event_time, latitude, longitude, direction.

    event_time comes from the date and time text (null when either is
    missing or malformed).  A place that is null or exactly 0.0/0.0 becomes
    null in both coordinates.  Direction is copied unchanged.
    """
    _, lat, lng = _place_columns()
    return (distinct_reports(collisions.select(
                "case_id", "collision_date", "collision_time", "latitude", "longitude", "direction"))
            .select("case_id",
                    event_time_from_text("collision_date", "collision_time").alias("event_time"),
                    lat.alias("latitude"), lng.alias("longitude"), "direction"))


def crash_quarantine(collisions: DataFrame) -> DataFrame:
    """One row per (case_id, reason) for each case failing a check.

    Reasons: bad_time (no parseable crash time), no_place (null or 0/0
    coordinates), before_2017 (older than the usable history) and
    bad_direction (not exactly north, south, east or west).
    """
    reports = distinct_reports(collisions.select(
        "case_id", "collision_date", "collision_time", "latitude", "longitude", "direction"))
    event_time = event_time_from_text("collision_date", "collision_time")
    missing_place, _, _ = _place_columns()
    words = list(DIRECTION_WORDS.values())
    reasons = F.array(
        F.when(event_time.isNull(), F.lit("bad_time")),
        F.when(missing_place, F.lit("no_place")),
        F.when(event_time < ntz_literal(USABLE_CRASH_FLOOR), F.lit("before_2017")),
        F.when(F.col("direction").isNull() | ~F.col("direction").isin(*words), F.lit("bad_direction")),
    )
    return (reports.select("case_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")))


def usable_events(events: DataFrame) -> DataFrame:
    """Events with a crash time inside the sensor feed's usable history."""
    return events.filter(F.col("event_time").isNotNull()
                         & (F.col("event_time") >= ntz_literal(USABLE_CRASH_FLOOR)))


def case_attributes(collisions: DataFrame, columns: list[str]) -> DataFrame:
    """The given attribute columns of each case, one row per case."""
    return distinct_reports(collisions.select("case_id", *columns))
