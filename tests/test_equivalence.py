"""Brute-force equivalents of the operators whose plans are custom.

Random inputs with fixed seeds; each operator must equal a naive version of
its meaning (theta join, range join, full sort, exact statistics).
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadimpact.functions.geo import haversine_m
from roadimpact.operators import align, impact, model, spatial, windows
from tests.test_fixtures import crashes_at, sensors

WORDS = {"N": "north", "S": "south", "E": "east", "W": "west"}


@pytest.mark.parametrize("max_m", [300.0, 2000.0, 20000.0])
def test_grid_match_equals_theta_join(spark, max_m):
    rng = np.random.default_rng(7)
    s_rows = [(int(i), "NSEW"[i % 4], float(34 + rng.uniform(0, 0.2)), float(-118 + rng.uniform(0, 0.2)))
              for i in range(60)]
    s_rows.append((99, "N", 70.0, 10.0))
    c_rows = [(int(1000 + i), float(34 + rng.uniform(0, 0.2)), float(-118 + rng.uniform(0, 0.2)),
               ["north", "south", "east", "west", "North "][i % 5]) for i in range(400)]
    c_rows += [(5000, 70.003, 10.01, "north"), (5001, None, -118.0, "north")]
    s, c = sensors(spark, s_rows), crashes_at(spark, c_rows)
    got = {(r.case_id, r.ID, round(r.distance_m, 6)) for r in spatial.match_crashes_to_sensors(c, s, max_m).collect()}
    sw = s.select("ID", "Fwy", "Direction", "Lat", "Lng").withColumn(
        "word", F.expr("CASE Direction WHEN 'N' THEN 'north' WHEN 'S' THEN 'south' "
                       "WHEN 'E' THEN 'east' WHEN 'W' THEN 'west' END"))
    cw = c.select("case_id", "latitude", "longitude", F.col("direction").alias("cdir"))
    naive = (sw.drop("Direction").crossJoin(cw)
             .filter((F.col("word") == F.col("cdir")) & (F.abs(F.col("Lat") - F.col("latitude")) < 0.05)
                     & (F.abs(F.col("Lng") - F.col("longitude")) < 0.05))
             .filter(F.expr("CASE cdir WHEN 'north' THEN Lat < latitude WHEN 'south' THEN Lat > latitude "
                            "WHEN 'east' THEN Lng < longitude WHEN 'west' THEN Lng > longitude END"))
             .withColumn("d", haversine_m("Lat", "Lng", "latitude", "longitude"))
             .filter(F.col("d") <= max_m))
    want = {(r.case_id, r.ID, round(r.d, 6)) for r in naive.collect()}
    assert got == want and len(want) > 0


def test_bucketed_window_equals_range_join(spark):
    rng = np.random.default_rng(3)
    base = dt.datetime(2020, 1, 1)
    s_rows = [(int(rng.integers(1, 4)), base + dt.timedelta(minutes=5 * int(k)), float(rng.normal()))
              for k in rng.choice(4000, 1500, replace=False)]
    series = spark.createDataFrame(s_rows, "sensor_id long, Time timestamp_ntz, value double").dropDuplicates(
        ["sensor_id", "Time"])
    e_rows = [(int(i), int(rng.integers(1, 4)), base + dt.timedelta(seconds=int(rng.integers(0, 4000 * 300))))
              for i in range(80)]
    pe = spark.createDataFrame(e_rows, "case_id long, sensor_id long, event_time timestamp_ntz")
    got = sorted(tuple(r) for r in windows.crash_window_from_events(pe, series, bucket_seconds=3 * 3600).collect())
    naive = (series.join(pe, "sensor_id")
             .filter((F.col("Time") >= F.col("event_time") - F.expr("INTERVAL 30 MINUTES"))
                     & (F.col("Time") <= F.col("event_time") + F.expr("INTERVAL 3 HOURS")))
             .select("Time", "value", "case_id", "sensor_id", "event_time"))
    assert got == sorted(tuple(r) for r in naive.collect())


def test_bucketed_asof_equals_full_scan(spark):
    rng = np.random.default_rng(5)
    base = dt.datetime(2020, 1, 1)
    s_rows = [(int(rng.integers(1, 3)), base + dt.timedelta(minutes=5 * int(k)), float(k))
              for k in rng.choice(20000, 300, replace=False)]
    series = spark.createDataFrame(s_rows, "sensor_id long, Time timestamp_ntz, value double").dropDuplicates(
        ["sensor_id", "Time"])
    e_rows = [(int(i), int(rng.integers(1, 4)), base + dt.timedelta(seconds=int(rng.integers(-86400, 20000 * 300))))
              for i in range(60)]
    pe = spark.createDataFrame(e_rows, "case_id long, sensor_id long, event_time timestamp_ntz")
    got = {r.case_id: tuple(r) for r in align.asof_before_after(pe, series).collect()}
    pts = {}
    for sid, t, v in s_rows:
        pts.setdefault(sid, {})[t] = v
    for cid, sid, et in e_rows:
        hist = sorted(pts.get(sid, {}).items())
        before = [x for x in hist if x[0] < et]
        after = [x for x in hist if x[0] > et]
        want = (cid, sid, et, before[-1][0] if before else None, before[-1][1] if before else None,
                after[0][0] if after else None, after[0][1] if after else None)
        assert got[cid] == want


def test_quantile_rank_error_within_one_percent(spark):
    rng = np.random.default_rng(2)
    vals = np.round(rng.standard_t(3, size=5000), 3)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(float("nan"),), (None,)], "v double")
    s = np.sort(vals)
    n = len(s)
    for r in impact.approx_quantiles(df, "v").collect():
        lo = np.searchsorted(s, r.q, side="left") + 1
        hi = np.searchsorted(s, r.q, side="right")
        assert min(abs(k - r.p * n) for k in (lo, hi)) <= 0.01 * n + 1 or lo <= r.p * n <= hi


def test_least_squares_projection_with_collinear_design(spark):
    rng = np.random.default_rng(6)
    n = 400
    a = rng.integers(0, 3, n)
    X = np.column_stack([(a == 0), (a == 1), (a == 2), rng.normal(size=n)]).astype(float)
    X = np.column_stack([X, 2 * X[:, 3]])  # a duplicated numeric column: singular design
    y = 3 + X[:, 0] * 2 - X[:, 3] + rng.normal(size=n)
    df = spark.createDataFrame([([float(v) for v in X[i]], float(y[i])) for i in range(n)], "x array<double>, value double")
    fit = model.fit_least_squares(df)
    pred = np.array([r.p for r in df.select(fit.predict_column("x").alias("p")).collect()])
    Xi = np.column_stack([np.ones(n), X])
    ref = Xi @ np.linalg.lstsq(Xi, y, rcond=None)[0]
    assert np.max(np.abs(pred - ref)) < 1e-8


def test_single_category_predicts_level_mean(spark):
    rows = [("a", 1.0), ("a", 3.0), ("b", 10.0), (None, 7.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "weather_1 string, value double")
    m = model.fit_value_model(df, categorical=["weather_1"], numeric=[])
    got = sorted((r.weather_1 or "", round(r.prediction, 9)) for r in m.transform(df).collect())
    assert got == [("", 8.0), ("", 8.0), ("a", 2.0), ("a", 2.0), ("b", 10.0)]


def test_constant_category_is_left_out_of_the_fit(spark):
    # road_surface has one level only: its block is empty and the fit equals the fit without it.
    rows = [("a", "dry", 1.0), ("a", "dry", 3.0), ("b", "dry", 10.0), (None, "dry", 7.0), (None, "dry", 9.0)]
    df = spark.createDataFrame(rows, "weather_1 string, road_surface string, value double")
    both = model.fit_value_model(df, categorical=["weather_1", "road_surface"], numeric=[])
    one = model.fit_value_model(df, categorical=["weather_1"], numeric=[])
    got = sorted((r.weather_1 or "", round(r.prediction, 9)) for r in both.transform(df).collect())
    want = sorted((r.weather_1 or "", round(r.prediction, 9)) for r in one.transform(df).collect())
    assert got == want == [("", 8.0), ("", 8.0), ("a", 2.0), ("a", 2.0), ("b", 10.0)]
