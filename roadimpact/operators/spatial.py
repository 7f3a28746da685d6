"""Crash-to-sensor matching by travel direction, upstream position and distance.

A crash matches a sensor when the crash's direction word equals the sensor's
(exact text), both coordinates differ by less than the box (0.05 degrees),
the sensor lies upstream and the haversine distance is at most ``max_m``.

Instead of a theta join (every crash against every sensor of its direction,
four keys in all), both sides get grid-cell keys: the crash its own cell,
each sensor the 3 x 3 cells around its own.  Cell sizes are derived from
``max_m`` so every match falls in a neighbouring cell (see
``functions.geo``); the exact tests run on the candidates only.  A crowded
cell is handled by adaptive skew-join splitting, and the registry side is
broadcast by adaptive execution only when its measured size is under the
broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.functions.geo import (direction_word, grid_column_width, grid_row_height,
                                      haversine_m, is_upstream, opposite_word)
from roadimpact.functions.timecols import epoch_micros, time_bucket
from roadimpact.operators.crashes import distinct_reports

DEFAULT_MAX_M = 500.0
DEFAULT_BOX_DEG = 0.05


def direction_words(sensors: DataFrame) -> DataFrame:
    """Each sensor's direction as a word and its opposite (null when the letter is not N/S/E/W)."""
    word = direction_word("Direction")
    return sensors.select("ID", word.alias("lg_direction_full"),
                          opposite_word(word).alias("opposite_direction"))


def in_cell(points: DataFrame, lat: str, lng: str, max_m: float, box_deg: float) -> DataFrame:
    """Points with the grid cell that holds them, as ``g_row`` and ``g_col``."""
    row_h = grid_row_height(max_m, box_deg)
    rows = points.withColumn("g_row", F.floor(F.col(lat) / F.lit(row_h)))
    width = grid_column_width(F.col("g_row"), row_h, max_m, box_deg)
    return rows.withColumn("g_col", F.floor(F.col(lng) / width))


def in_neighbour_cells(points: DataFrame, lat: str, lng: str, max_m: float, box_deg: float) -> DataFrame:
    """Each point once for each of the 3 x 3 cells around it, which hold all points within ``max_m``."""
    offsets = F.sequence(F.lit(-1), F.lit(1))
    row_h = grid_row_height(max_m, box_deg)
    rows = (points.withColumn("d_row", F.explode(offsets))
            .withColumn("g_row", F.floor(F.col(lat) / F.lit(row_h)) + F.col("d_row")))
    width = grid_column_width(F.col("g_row"), row_h, max_m, box_deg)
    return (rows.withColumn("d_col", F.explode(offsets))
            .withColumn("g_col", F.floor(F.col(lng) / width) + F.col("d_col"))
            .drop("d_row", "d_col"))


def _grid_sensors(sensors: DataFrame, max_m: float, box_deg: float) -> DataFrame:
    s = (sensors.select(F.col("ID"), F.col("Fwy").alias("lg_road"),
                        direction_word("Direction").alias("word"),
                        F.col("Lat").alias("lg_lat"), F.col("Lng").alias("lg_lng"))
         .filter(F.col("word").isNotNull() & F.col("lg_lat").isNotNull() & F.col("lg_lng").isNotNull()))
    return in_neighbour_cells(s, "lg_lat", "lg_lng", max_m, box_deg)


def _grid_crashes(collisions: DataFrame, max_m: float, box_deg: float) -> DataFrame:
    c = (distinct_reports(collisions.select("case_id", "latitude", "longitude", "direction"))
         .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                 & F.col("direction").isNotNull())
         .select("case_id", F.col("direction"), F.col("latitude").alias("sw_lat"),
                 F.col("longitude").alias("sw_lng")))
    return in_cell(c, "sw_lat", "sw_lng", max_m, box_deg)


def _near(collisions: DataFrame, sensors: DataFrame, max_m: float, box_deg: float) -> DataFrame:
    """Crashes with the sensors whose ``word`` is their direction, in the box and within ``max_m``."""
    crashes = _grid_crashes(collisions, max_m, box_deg)
    cand = crashes.join(sensors, (crashes["direction"] == sensors["word"])
                        & (crashes["g_row"] == sensors["g_row"]) & (crashes["g_col"] == sensors["g_col"]))
    in_box = ((F.abs(F.col("lg_lat") - F.col("sw_lat")) < F.lit(box_deg))
              & (F.abs(F.col("lg_lng") - F.col("sw_lng")) < F.lit(box_deg)))
    dist = haversine_m("lg_lat", "lg_lng", "sw_lat", "sw_lng")
    return (cand.filter(in_box)
            .select("ID", "case_id", "lg_lat", "lg_lng", "lg_road", crashes["direction"],
                    "sw_lat", "sw_lng", dist.alias("distance_m"))
            .filter(F.col("distance_m") <= F.lit(float(max_m))))


def match_crashes_to_sensors(collisions: DataFrame, sensors: DataFrame,
                             max_m: float = DEFAULT_MAX_M,
                             box_deg: float = DEFAULT_BOX_DEG) -> DataFrame:
    """Matched (crash, sensor) pairs with the sensor's and crash's places and distance.

    Columns: ID, case_id, lg_lat, lg_lng, lg_road, direction, sw_lat, sw_lng,
    distance_m; one row per matching (case_id, ID).
    """
    upstream = is_upstream(F.col("direction"), "lg_lat", "lg_lng", "sw_lat", "sw_lng")
    return _near(collisions, _grid_sensors(sensors, max_m, box_deg), max_m, box_deg).filter(upstream)


def opposite_sensors(collisions: DataFrame, sensors: DataFrame, max_m: float = DEFAULT_MAX_M,
                     box_deg: float = DEFAULT_BOX_DEG) -> DataFrame:
    """As ``match_crashes_to_sensors``, with the sensors of the opposite carriageway on both sides of the crash."""
    across = _grid_sensors(sensors, max_m, box_deg).withColumn("word", opposite_word("word"))
    return _near(collisions, across, max_m, box_deg)


def nearest_sensor(pairs: DataFrame) -> DataFrame:
    """Per matched crash: the closest sensor (ties to the smaller ID), its distance, candidate count."""
    best = F.min(F.struct("distance_m", "ID"))
    return (pairs.groupBy("case_id")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("n_sensors"))
            .select("case_id", F.col("b.ID").alias("ID"), F.col("b.distance_m").alias("distance_m"),
                    "n_sensors"))


def match_counts_by_radius(collisions: DataFrame, sensors: DataFrame,
                           radii: Sequence[float] = (250.0, 500.0, 1000.0, 2000.0),
                           box_deg: float = DEFAULT_BOX_DEG) -> DataFrame:
    """Matched pairs and matched crashes for each search radius, from one join at the largest."""
    radii = sorted(float(r) for r in radii)
    pairs = match_crashes_to_sensors(collisions, sensors, radii[-1], box_deg)
    aggs = []
    for i, r in enumerate(radii):
        within = F.col("distance_m") <= F.lit(r)
        aggs.append(F.count(F.when(within, F.lit(1))).alias(f"p{i}"))
        aggs.append(F.count_distinct(F.when(within, F.col("case_id"))).alias(f"c{i}"))
    wide = pairs.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(r).alias("max_m"), F.col(f"p{i}").alias("n_pairs"), F.col(f"c{i}").alias("n_cases"))
        for i, r in enumerate(radii)]))
    return wide.select(rows.alias("r")).select("r.max_m", "r.n_pairs", "r.n_cases")


SECONDARY_WITHIN_S = 3 * 3600


def secondary_crashes(events: DataFrame, within_s: int = SECONDARY_WITHIN_S, max_m: float = DEFAULT_MAX_M,
                      box_deg: float = DEFAULT_BOX_DEG) -> DataFrame:
    """Pairs of crashes on one travel direction, the later one upstream of the first soon after it.

    One row per (first_case_id, case_id) where ``case_id`` happened more than 0
    and at most ``within_s`` seconds later, in the box and at most ``max_m``
    metres upstream.  A self-join keyed by direction, grid cell and time bucket:
    the first crash stands in the cells around it, the later one in its own time
    bucket and the one before, so crashes of a busy place meet only those of
    about the same time.
    """
    placed = events.filter(F.col("event_time").isNotNull() & F.col("latitude").isNotNull()
                           & F.col("longitude").isNotNull()).withColumn("bucket", time_bucket("event_time", within_s))
    first = in_neighbour_cells(
        placed.select(F.col("case_id").alias("first_case_id"), F.col("event_time").alias("first_time"), "direction",
                      F.col("latitude").alias("first_lat"), F.col("longitude").alias("first_lng"), "bucket"),
        "first_lat", "first_lng", max_m, box_deg)
    later = in_cell(placed, "latitude", "longitude", max_m, box_deg).withColumn(
        "bucket", F.explode(F.array(F.col("bucket"), F.col("bucket") - 1)))
    gap = epoch_micros("event_time") - epoch_micros("first_time")
    near = ((F.abs(F.col("latitude") - F.col("first_lat")) < F.lit(box_deg))
            & (F.abs(F.col("longitude") - F.col("first_lng")) < F.lit(box_deg))
            & is_upstream(F.col("direction"), "latitude", "longitude", "first_lat", "first_lng"))
    return (first.join(later, ["direction", "g_row", "g_col", "bucket"])
            .filter((gap > 0) & (gap <= F.lit(within_s * 1_000_000)) & near)
            .select("first_case_id", "case_id", (gap / F.lit(60e6)).alias("minutes_after"),
                    haversine_m("latitude", "longitude", "first_lat", "first_lng").alias("distance_m"))
            .filter(F.col("distance_m") <= F.lit(float(max_m))))


def case_sensor_times(pairs: DataFrame, collisions: DataFrame) -> DataFrame:
    """Each matched pair with its crash's date and time text, unchanged."""
    times = distinct_reports(collisions.select("case_id", "collision_date", "collision_time"))
    return (pairs.select("case_id", "ID").dropDuplicates(["case_id", "ID"])
            .join(times, "case_id")
            .select("case_id", "ID", "collision_date", "collision_time"))
