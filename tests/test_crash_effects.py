"""Secondary crashes, lost traffic, disruptions, coverage and forecasts against plain versions and hand-made cases."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadimpact import schemas
from roadimpact.operators import impact, spatial, traffic_forecast, typical
from roadimpact.plans import impact_jobs
from roadimpact.plans.model_jobs import forecast_later_cases

T = dt.datetime
WINDOW = "Time timestamp_ntz, value double, case_id long, sensor_id long, event_time timestamp_ntz"
GRID = "sensor_id long, Time timestamp_ntz, value double"


def metres(lat1, lng1, lat2, lng2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = (math.sin((b - a) / 2) ** 2
         + math.cos(a) * math.cos(b) * math.sin(math.radians(lng2 - lng1) / 2) ** 2)
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("within_s, max_m", [(3 * 3600, 500.0), (1800, 4000.0)])
def test_secondary_crashes_equal_an_exhaustive_comparison(spark, within_s, max_m):
    rng = np.random.default_rng(5)
    words = ["north", "south", "east", "west", "North", None]
    rows = [(i, T(2016, 12, 31, 20) + dt.timedelta(seconds=int(rng.integers(0, 30_000))) if i % 19 else None,
             float(34 + rng.uniform(0, 0.03)) if i % 23 else None, float(-118 + rng.uniform(0, 0.03)),
             words[i % 6]) for i in range(700)]
    # A chain along one road, two reports of one moment and place, and limits that are just met.
    base = T(2020, 2, 29, 23, 0)
    rows += [(900 + k, base + dt.timedelta(minutes=50 * k), 34.0 - 0.002 * k, -118.0, "north") for k in range(5)]
    rows += [(910, base, 34.5, -118.0, "south"), (911, base, 34.5, -118.0, "south"),
             (912, base + dt.timedelta(seconds=within_s), 34.501, -118.0, "south"),
             (913, base + dt.timedelta(seconds=within_s + 1), 34.501, -118.0, "south")]
    upstream = {"north": lambda a, b: a[2] < b[2], "south": lambda a, b: a[2] > b[2],
                "east": lambda a, b: a[3] < b[3], "west": lambda a, b: a[3] > b[3]}
    known = [r for r in rows if None not in r and r[4] in upstream]
    expected = {(a[0], b[0]): ((b[1] - a[1]).total_seconds() / 60, metres(*b[2:4], *a[2:4]))
                for a in known for b in known
                if a[4] == b[4] and 0 < (b[1] - a[1]).total_seconds() <= within_s and upstream[a[4]](b, a)
                and abs(a[2] - b[2]) < 0.05 and abs(a[3] - b[3]) < 0.05 and metres(*b[2:4], *a[2:4]) <= max_m}
    found = spatial.secondary_crashes(spark.createDataFrame(rows, schemas.CRASH_EVENTS), within_s, max_m).collect()
    assert len(found) == len(expected) > 10
    for row in found:
        assert (row.minutes_after, row.distance_m) == pytest.approx(expected[row.first_case_id, row.case_id])
    pairs = {(r.first_case_id, r.case_id) for r in found}
    assert (910, 912) in pairs and (911, 912) in pairs and (910, 913) not in pairs and (910, 911) not in pairs


def test_lost_traffic_against_other_mondays(spark):
    crash = T(2020, 1, 6, 8, 0)  # a Monday
    grid = [(7, crash, 60.0), (7, crash + dt.timedelta(minutes=5), 50.0), (7, crash + dt.timedelta(days=7), 100.0),
            (7, crash + dt.timedelta(days=14), 80.0), (7, crash + dt.timedelta(days=1), 999.0), (8, crash, 999.0)]
    window = spark.createDataFrame([(t, v, 1, 7, crash) for s, t, v in grid[:2]]
                                   + [(crash - dt.timedelta(minutes=5), 70.0, 1, 7, crash)], WINDOW)
    usual = typical.typical_values(spark.createDataFrame(grid, GRID), window)
    assert [tuple(r) for r in typical.lost_traffic(window, usual).collect()] == [(1, 7, 1, 60.0, 90.0, 30.0)]


def test_disruptions_end_at_gaps_but_not_at_midnight(spark):
    days = [T(2020, 1, 6) + dt.timedelta(days=7 * k) for k in range(20)]
    steps = list(range(90, 110)) + list(range(284, 292))  # around 08:20, and over midnight
    rows = [(1, day + dt.timedelta(minutes=5 * k), 100.0) for day in days for k in steps]
    odd = {96: 95.0, 97: 80.0, 98: 70.0, 99: 85.0, 100: 90.0, 102: 10.0, 103: 10.0, 105: 10.0,
           286: 50.0, 287: 50.0, 288: 50.0, 289: 50.0}
    last = T(2020, 6, 1)
    rows += [(1, last + dt.timedelta(minutes=5 * k), odd.get(k, 100.0)) for k in steps if k != 104]
    usual = spark.createDataFrame([(1, wd, 300 * (k % 288), 100.0) for k in steps for wd in (0, 1)],
                                  "sensor_id long, weekday int, clock long, typical double")
    found = typical.disruptions(spark.createDataFrame(rows, GRID), usual)
    at = [last + dt.timedelta(minutes=5 * k) for k in (97, 99, 286, 289)]
    assert sorted(tuple(r) for r in found.collect()) == [(1, at[0], at[1], 3, 65.0), (1, at[2], at[3], 4, 200.0)]
    crashes = [(1, 1, at[0] - dt.timedelta(hours=3)), (2, 1, at[1]), (3, 1, at[1] + dt.timedelta(seconds=1)),
               (4, 1, at[0] - dt.timedelta(hours=3, seconds=1)), (5, 2, at[0]), (6, 1, None)]
    events = spark.createDataFrame(crashes, "case_id long, sensor_id long, event_time timestamp_ntz")
    assert {r.start_time: r.n_crashes for r in typical.with_crashes(found, events).collect()} == {at[0]: 2, at[2]: 0}


def made_up_cases(spark, n, change_later=0.0):
    """Pairs whose effect depends on the hour alone, with odd attributes (made up for the test)."""
    rng = np.random.default_rng(1)
    effect = rng.normal(scale=40, size=24)
    blank = dict.fromkeys(schemas.COLLISIONS.fieldNames())
    reports, pairs = [], []
    for i in range(n):
        hour, late = i % 24, i >= 0.8 * n
        day = T(2020, 1, 1) + dt.timedelta(days=i // 24)
        attributes = {"weather_1": "unseen" if late and i % 5 == 0 else "ab"[i % 2], "population": ["3", "x", None][i % 3],
                      "distance": [1.5, math.nan, math.inf, None][i % 4], "party_count": i % 7}
        reports.append(tuple((blank | attributes | {"case_id": i, "collision_date": f"{day:%Y-%m-%d}",
                                                    "collision_time": f"{hour:02}:00:00"}).values()))
        delta = float(effect[hour] + (change_later if late else 0))
        pairs.append((i, 1, float(100 + i % 50), delta))
    return (spark.createDataFrame(pairs, "case_id long, sensor_id long, pre_mean double, delta_value double"),
            spark.createDataFrame(reports, schemas.COLLISIONS))


def test_forecast_learns_the_hour_from_earlier_cases_only(spark):
    pairs, reports = made_up_cases(spark, 960)
    found = {r.case_id: r for r in forecast_later_cases(pairs, reports).collect()}
    assert sorted(found) == list(range(768, 960))
    assert all(math.isfinite(r.prediction) for r in found.values())
    trained_mean = pairs.where("case_id < 768").agg(F.avg("delta_value")).first()[0]
    error = sum((r.delta_value - r.prediction) ** 2 for r in found.values())
    assert error <= 0.25 * sum((r.delta_value - trained_mean) ** 2 for r in found.values())
    changed = forecast_later_cases(made_up_cases(spark, 960, change_later=500.0)[0], reports)
    assert {r.case_id: r.prediction for r in changed.collect()} == pytest.approx(
        {k: r.prediction for k, r in found.items()})


@pytest.mark.parametrize("n, scored", [(0, 0), (1, 0), (2, 1)])
def test_forecast_of_few_cases(spark, n, scored):
    pairs, reports = made_up_cases(spark, max(n, 1))
    assert forecast_later_cases(pairs.where(F.col("case_id") < n), reports).count() == scored


EFFECTS = "case_id long, sensor_id long, n_pre long, n_post long, pre_mean double, post_mean double, ttr_minutes double"


def test_queue_ends_at_the_first_sensor_that_is_not_slowed(spark):
    rows = [(1, 1, 1, 1, 100.0, 60.0, 20.0), (1, 2, 1, 1, 100.0, 50.0, 45.0), (1, 3, 1, 1, 100.0, 90.0, 5.0),
            (1, 4, 1, 1, 100.0, 10.0, 90.0), (1, 5, 1, 0, 100.0, None, None),  # the last can't be measured
            (2, 1, 1, 1, 100.0, 100.0, 5.0), (3, 2, 1, 1, 100.0, 10.0, None), (3, 1, 1, 1, 100.0, 10.0, 10.0),
            (4, 8, 1, 1, 100.0, 10.0, 10.0), (4, 7, 1, 1, 100.0, 95.0, 10.0)]  # two sensors at one distance
    at = {1: 300.0, 2: 900.0, 3: 1500.0, 4: 2200.0, 5: 100.0, 7: 50.0, 8: 50.0}
    pairs = spark.createDataFrame([(r[0], r[1], at[r[1]]) for r in rows], "case_id long, ID long, distance_m double")
    found = impact.queue_reach(spark.createDataFrame(rows, EFFECTS), pairs)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 4, 2, 900.0, 45.0), (2, 1, 0, 0.0, None), (3, 2, 2, 900.0, None), (4, 2, 0, 0.0, None)]


def made_up_road(spark, folder, after):
    """A crash northward, a sensor upstream, two across and one too far; readings every 5 minutes (made up)."""
    crash = T(2020, 1, 6, 8, 0)
    blank = dict.fromkeys(schemas.COLLISIONS.fieldNames())
    report = blank | {"case_id": 1, "collision_date": "2020-01-06", "collision_time": "08:00:00", "latitude": 34.0,
                      "longitude": -118.0, "direction": "north"}
    sensors = [(1, 33.999, "N"), (2, 33.999, "S"), (3, 34.001, "S"), (4, 34.01, "S"), (5, 34.001, "N")]
    levels = {1: (100.0, 60.0), 2: (90.0, 80.0), 3: (50.0, 40.0), 4: (9.0, 1.0), 5: (9.0, 1.0)}
    readings = [(s, crash + dt.timedelta(minutes=m), levels[s][m >= 0] + after * (m >= 0), 0.1, 60.0, crash)
                for s in levels for m in range(-60, 65, 5)]
    tables = {"collisions": ([tuple(report.values())] * 2, schemas.COLLISIONS),
              "sensor_meta": ([(s, "I-1", d, 1, "x", lat, -118.0, 2, "ML") for s, lat, d in sensors], schemas.SENSOR_META),
              "detector_readings": (readings, schemas.DETECTOR_READINGS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("after", [0.0, 25.0])
def test_net_effect_is_free_of_what_both_carriageways_share(spark, tmp_path, after):
    folder = made_up_road(spark, tmp_path, after)
    assert [tuple(r) for r in impact_jobs.crash_net_effect(spark, folder).collect()] == [
        (1, 1, 2, -40.0 + after, -10.0 + after, -30.0)]


def test_breakdowns_of_one_crash(spark, tmp_path):
    folder = made_up_road(spark, tmp_path, 0.0)
    summary = {"n_pairs": 1, "n_cases": 1, "mean_delta": -40.0, "n_recovered": 0, "mean_ttr": None}
    assert impact_jobs.impact_by_hour(spark, folder).first().asDict() == {"crash_hour": 8} | summary
    assert impact_jobs.impact_by_weekday(spark, folder).first().asDict() == {"weekday": 1} | summary
    assert impact_jobs.impact_by_severity(spark, folder).first().asDict() == {
        "collision_severity": None, "mean_party_count": None} | summary
    survival = impact_jobs.recovery_survival(spark, folder).orderBy("minute").collect()
    assert [tuple(r) for r in survival] == [(m, 1, 1, 1.0) for m in range(181)]


def test_risk_by_traffic_level(spark):
    at = [T(2020, 1, 1, 8) + dt.timedelta(minutes=5 * k) for k in range(4)]
    grid = spark.createDataFrame([(1, t, v) for t, v in zip(at, (5.0, 5.0, 7.0, 9.0))], GRID)
    # Before the second reading, right at the third, 5 minutes after the last, and a second later still.
    times = [at[1], at[2], at[3] + dt.timedelta(minutes=5), at[3] + dt.timedelta(minutes=5, seconds=1)]
    events = spark.createDataFrame([(i, 1, t) for i, t in enumerate(times)], "case_id long, sensor_id long, event_time timestamp_ntz")
    found = sorted(tuple(r) for r in typical.risk_by_level(grid, events).collect())
    assert found == [(0, 2, 2, pytest.approx(4 / 3)), (5, 1, 0, 0.0), (7, 1, 1, pytest.approx(4 / 3))]
    assert {r.rel_risk for r in typical.risk_by_level(grid, events.limit(0)).collect()} == {None}


def test_traffic_forecast_looks_at_nothing_later_than_an_hour_before(spark):
    rng = np.random.default_rng(4)
    course = rng.uniform(10, 200, 24)
    days = [T(2020, 3, 1) + dt.timedelta(days=k) for k in range(40)]
    rows = [(s, day + dt.timedelta(hours=h), float(course[h])) for s in (1, 2) for day in days for h in range(24)]
    rows += [(3, days[-1] + dt.timedelta(hours=h), float(course[h])) for h in (5, 20)]  # a new sensor
    grid = spark.createDataFrame(rows, GRID)
    start = traffic_forecast.first_scored_day(grid)
    assert start == days[32].date() and traffic_forecast.first_scored_day(grid.where("Time < '2020-03-05'")) is None
    found = {(r.sensor_id, r.Time): r.prediction for r in traffic_forecast.forecast(grid, start).collect()}
    scored = {(s, t): v for s, t, v in rows if t >= days[32]}
    assert found.keys() == scored.keys()
    error = math.sqrt(np.mean([(found[k] - v) ** 2 for k, v in scored.items()]))
    assert error <= 0.5 * course.std()
    cut = days[35] + dt.timedelta(hours=12)
    changed = grid.withColumn("value", F.when(F.col("Time") >= F.lit(str(cut)).cast("timestamp_ntz"), 9999.0).otherwise(F.col("value")))
    again = {(r.sensor_id, r.Time): r.prediction for r in traffic_forecast.forecast(changed, start).collect()}
    known = [k for k in found if k[1] < cut + dt.timedelta(hours=1)]
    assert [again[k] for k in known] == pytest.approx([found[k] for k in known])


def test_forecast_inputs_take_one_shuffle_by_sensor(spark):
    days = [T(2020, 3, 2) + dt.timedelta(days=k) for k in range(7)]  # Monday to Sunday
    rows = [(1, day + dt.timedelta(hours=h), 10.0 * k + h) for k, day in enumerate(days) for h in (7, 8)]
    rows += [(2, days[6] + dt.timedelta(hours=h), 50.0) for h in (8, 10)]
    found = traffic_forecast.with_inputs(spark.createDataFrame(rows, GRID), days[6].date())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(sensor_id") == 1
    by_key = {(r.sensor_id, r.Time): (r.usual, r.off) for r in found.collect()}
    assert by_key[1, days[0].replace(hour=8)] == (28.0, -20.0)  # a working day, and the hour before it
    assert by_key[1, days[6].replace(hour=8)] == (58.0, 10.0)  # Saturday's value is usual at weekends
    assert by_key[2, days[6].replace(hour=8)] == (33.0, 0.0)  # unknown sensor: the clock time's mean
    assert by_key[2, days[6].replace(hour=10)] == (32.5, 0.0)  # unknown clock time: the mean of all
