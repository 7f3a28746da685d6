"""Hand-computed cases: closed and open bounds, ties, nulls, time text, histograms."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadimpact.functions.geo import haversine_m
from roadimpact.functions.timecols import event_time_from_text, half_year_key
from roadimpact.operators import align, impact, readings, spatial, windows

T = dt.datetime


def aligned_rows(spark, pairs):
    rows = [(T(2020, 1, 1, 8, 0), float(v), 1, 7, T(2020, 1, 1, 8, 0), float(md)) for md, v in pairs]
    return spark.createDataFrame(rows, "Time timestamp_ntz, value double, case_id long, sensor_id long, "
                                       "event_time timestamp_ntz, minute_diff double")


def test_delta_closed_ranges(spark):
    a = aligned_rows(spark, [(-35, 99), (-30, 10), (-5, 20), (0, 5), (30, 15), (35, 100)])
    r = impact.impact_delta(impact.pair_impact(a)).first()
    assert (r.pre_mean, r.post_mean, r.delta_value) == (15.0, 10.0, -5.0)


def test_recovery_first_minute_in_band(spark):
    a = aligned_rows(spark, [(-35, 99), (-30, 10), (-5, 20), (0, 5), (30, 15), (35, 100)])
    assert impact.recovery_time(impact.pair_impact(a)).first().ttr_minutes == 30.0


def test_no_recovery_gives_no_row(spark):
    a = aligned_rows(spark, [(-30, 10), (-5, 20), (0, 5)])
    assert impact.recovery_time(impact.pair_impact(a)).count() == 0


def test_negative_and_zero_pre_mean(spark):
    neg = aligned_rows(spark, [(-30, -10), (5, -10)])
    assert impact.recovery_time(impact.pair_impact(neg)).count() == 0
    zero = aligned_rows(spark, [(-30, 0), (5, 1), (10, 0)])
    assert impact.recovery_time(impact.pair_impact(zero)).first().ttr_minutes == 10.0


def window_rows(spark, rows, event=T(2020, 1, 1, 8, 32, 30)):
    data = [(t, float(v), c, s, event) for t, v, c, s in rows]
    return spark.createDataFrame(data, "Time timestamp_ntz, value double, case_id long, sensor_id long, "
                                       "event_time timestamp_ntz")


def test_flag_tie_goes_to_earlier_time_on_every_sensor(spark):
    w = window_rows(spark, [(T(2020, 1, 1, 8, 30), 1, 1, 8), (T(2020, 1, 1, 8, 35), 2, 1, 7),
                            (T(2020, 1, 1, 8, 30), 3, 1, 7), (T(2020, 1, 1, 8, 35), 4, 1, 8)])
    flagged = {(r.Time.minute, r.sensor_id): r.isCaseTime for r in align.flag_crash_time(w).collect()}
    assert flagged == {(30, 7): 1, (30, 8): 1, (35, 7): 0, (35, 8): 0}


def test_flag_tolerance_150_in_151_out(spark):
    e = T(2020, 1, 1, 8, 0, 0)
    inside = window_rows(spark, [(T(2020, 1, 1, 8, 2, 30), 1, 1, 7)], e)
    outside = window_rows(spark, [(T(2020, 1, 1, 8, 2, 31), 1, 1, 7)], e)
    assert align.flag_crash_time(inside).first().isCaseTime == 1
    assert align.flag_crash_time(outside).first().isCaseTime == 0


def test_align_minute_offsets_and_unflagged_pairs(spark):
    w = window_rows(spark, [(T(2020, 1, 1, 8, 30), 1, 1, 7), (T(2020, 1, 1, 8, 31, 30), 2, 1, 7),
                            (T(2020, 1, 1, 9, 0), 3, 1, 9)])
    rows = align.align_on_flag(align.flag_crash_time(w)).collect()
    assert sorted(r.minute_diff for r in rows) == [-1.5, 0.0]
    assert {r.sensor_id for r in rows} == {7}


def series(spark, rows):
    return spark.createDataFrame([(s, t, float(v)) for s, t, v in rows],
                                 "sensor_id long, Time timestamp_ntz, value double")


def test_asof_strictly_before_and_after(spark):
    s = series(spark, [(7, T(2020, 1, 1, 7, 55), 1), (7, T(2020, 1, 1, 8, 0), 2), (7, T(2020, 1, 1, 8, 5), 3)])
    ev = spark.createDataFrame([(1, 7, T(2020, 1, 1, 8, 0)), (2, 9, T(2020, 1, 1, 8, 0)), (3, 7, None)],
                               "case_id long, sensor_id long, event_time timestamp_ntz")
    out = {r.case_id: r for r in align.asof_before_after(ev, s).collect()}
    assert (out[1].value_before, out[1].value_after) == (1.0, 3.0)
    assert out[2].time_before is None and out[2].time_after is None
    assert out[3].value_before is None and out[3].value_after is None


def test_asof_reaches_across_empty_days(spark):
    s = series(spark, [(7, T(2020, 1, 1, 7, 0), 1), (7, T(2020, 1, 9, 8, 5), 3)])
    ev = spark.createDataFrame([(1, 7, T(2020, 1, 5, 8, 0))], "case_id long, sensor_id long, event_time timestamp_ntz")
    r = align.asof_before_after(ev, s).first()
    assert (r.time_before, r.time_after) == (T(2020, 1, 1, 7, 0), T(2020, 1, 9, 8, 5))


def test_haversine_reference_distance(spark):
    d = spark.range(1).select(haversine_m(F.lit(34.0), F.lit(-118.0), F.lit(34.001), F.lit(-118.0))).first()[0]
    assert d == pytest.approx(111.19492664, abs=1e-6)


def sensors(spark, rows):
    return spark.createDataFrame(
        [(i, "I-5", d, 7, "X", lat, lng, 3, "ML") for i, d, lat, lng in rows],
        "ID long, Fwy string, Direction string, District int, County string, Lat double, Lng double, "
        "Lanes int, Type string")


def crashes_at(spark, rows):
    cols = [None] * 17
    return spark.createDataFrame([(c, None, None, lat, lng, d, *cols) for c, lat, lng, d in rows],
                                 "case_id long, collision_date string, collision_time string, latitude double, "
                                 "longitude double, direction string, primary_road string, secondary_road string, "
                                 "county_location string, population string, distance double, intersection string, "
                                 "weather_1 string, road_surface string, road_condition_1 string, lighting string, "
                                 "ramp_intersection string, primary_ramp string, truck_collision string, "
                                 "tow_away string, collision_severity int, killed_victims int, party_count int")


def test_upstream_direction_and_exact_text(spark):
    s = sensors(spark, [(1, "N", 34.0, -118.0), (2, "S", 34.0, -118.0), (3, "n", 34.0, -118.0)])
    c = crashes_at(spark, [(10, 34.001, -118.0, "north"), (11, 34.001, -118.0, "south"),
                           (12, 34.001, -118.0, "North "), (13, 34.001, -118.0, "N")])
    got = {(r.case_id, r.ID) for r in spatial.match_crashes_to_sensors(c, s).collect()}
    assert got == {(10, 1)}


def test_box_is_strict(spark):
    s = sensors(spark, [(1, "N", 0.0, 10.0), (2, "N", 0.0, 20.0)])
    c = crashes_at(spark, [(10, 0.05, 10.0, "north"), (11, 0.0499, 20.0, "north")])
    got = {(r.case_id, r.ID) for r in spatial.match_crashes_to_sensors(c, s, max_m=10_000.0).collect()}
    assert got == {(11, 2)}


def test_half_year_boundaries(spark):
    df = spark.createDataFrame([(T(2020, 7, 2, 11, 59, 59),), (T(2020, 7, 2, 12, 0, 0),),
                                (T(2019, 12, 31, 23, 55),), (T(2020, 1, 1, 0, 0),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(half_year_key("t")).collect()] == [
        "2020_part1", "2020_part2", "2019_part2", "2020_part1"]


def test_interval_ends_and_new_year(spark):
    e = T(2019, 12, 31, 23, 0)
    s = series(spark, [(7, T(2019, 12, 31, 22, 30), 1), (7, T(2020, 1, 1, 2, 0), 2),
                       (7, T(2019, 12, 31, 22, 29, 59), 3), (7, T(2020, 1, 1, 2, 0, 1), 4),
                       (7, T(2020, 1, 1, 0, 30), 5)])
    pe = spark.createDataFrame([(1, 7, e)], "case_id long, sensor_id long, event_time timestamp_ntz")
    got = sorted(r.value for r in windows.crash_window_from_events(pe, s).collect())
    assert got == [1.0, 2.0, 5.0]


def test_histogram_last_bin_closed(spark):
    v = spark.createDataFrame([(0.0,), (2.0,), (9.9,), (10.0,), (float("nan"),), (None,)], "v double")
    got = [(r.bin, r["count"]) for r in impact.equal_width_histogram(spark, v, "v", 5).orderBy("bin").collect()]
    assert got == [(1, 1), (2, 1), (3, 0), (4, 0), (5, 2)]


def test_histogram_single_value_and_empty(spark):
    one = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = impact.equal_width_histogram(spark, one, "v", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert impact.equal_width_histogram(spark, empty, "v", 2).count() == 0


@pytest.mark.parametrize("d,t", [("2020-01-01", None), (None, "08:00:00"), ("2020-02-31", "08:00:00"),
                                 ("2020-01-01", "25:00:00"), ("2020-01-01", "8:05"), ("", "")])
def test_bad_time_text_is_null(spark, d, t):
    df = spark.createDataFrame([(d, t)], "d string, t string")
    assert df.select(event_time_from_text("d", "t")).first()[0] is None


def test_padded_time_text_parses(spark):
    df = spark.createDataFrame([(" 2020-01-01 ", "08:05:00 ")], "d string, t string")
    assert df.select(event_time_from_text("d", "t")).first()[0] == T(2020, 1, 1, 8, 5)


def test_clean_nonfinite_drops_missing(spark):
    raw = spark.createDataFrame(
        [(1, T(2020, 1, 1), v, 0.1, 60.0, T(2020, 1, 1)) for v in (1.0, float("inf"), float("nan"), None, 1.0)],
        "sensor_id long, ts timestamp_ntz, flow double, occupancy double, speed double, ingested_at timestamp_ntz")
    assert readings.clean_nonfinite(raw).count() == 2


def test_latest_delivery_wins_with_value_ties(spark):
    t0, late = T(2020, 1, 1), T(2020, 1, 3)
    raw = spark.createDataFrame(
        [(1, t0, 5.0, 0.1, 60.0, t0), (1, t0, 7.0, 0.1, 60.0, late), (1, t0, None, 0.1, 60.0, late),
         (2, t0, 1.0, None, 1.0, t0), (2, t0, 1.0, 0.2, 1.0, t0), (3, t0, 1.0, 0.2, 1.0, t0),
         (3, t0, float("nan"), 0.2, 1.0, t0)],
        "sensor_id long, ts timestamp_ntz, flow double, occupancy double, speed double, ingested_at timestamp_ntz")
    got = {r.sensor_id: r for r in readings.curate_readings(raw).collect()}
    assert got[1].flow == 7.0 and got[2].occupancy == 0.2 and math.isnan(got[3].flow)


def test_distance_band_edges_are_closed_above(spark):
    rows = [(0.0,), (100.0,), (100.0001,), (250.0,), (499.9,), (500.0,), (600.0,), (None,)]
    df = spark.createDataFrame(rows, "d double")
    got = [r.band for r in df.select(impact.distance_band("d").alias("band")).collect()]
    assert got == ["0-100 m", "0-100 m", "100-250 m", "100-250 m", "250-500 m", "250-500 m",
                   "over 500 m", None]
