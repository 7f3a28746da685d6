"""Merge log idempotency, CSV round trip, and streaming results equal to batch after restarts."""

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadimpact import schemas
from roadimpact.operators import align, impact, readings, windows
from roadimpact.plans.feed_jobs import readings_store
from roadimpact.sources import csv as csv_io
from roadimpact.streaming.daytable import DayTable
from roadimpact.streaming.feed import GRID_SCHEMA, FeedPipeline, feed_stream

T = dt.datetime


def made_up_feed(spark, n=3000, seed=11):
    """A small feed with copies, late re-deliveries, NaN and null flows (made up for the test)."""
    rng = np.random.default_rng(seed)
    base = T(2020, 3, 1)
    rows = []
    for i in range(n):
        sid = int(rng.integers(1, 4))
        ts = base + dt.timedelta(seconds=30 * int(rng.integers(0, 5 * 2880)))
        flow = [float(rng.integers(0, 300)), float("nan"), None, float("inf")][int(rng.integers(0, 20)) % 4 if i % 7 == 0 else 0]
        ing = ts + dt.timedelta(minutes=int(rng.integers(1, 10)))
        rows.append((sid, ts, flow, 0.1, 60.0, ing))
        if i % 13 == 0:
            rows.append((sid, ts, flow, 0.1, 60.0, ing))
        if i % 17 == 0:
            rows.append((sid, ts, float(rng.integers(0, 300)), 0.2, 61.0, ing + dt.timedelta(days=2)))
    return spark.createDataFrame(rows, schemas.DETECTOR_READINGS)


def as_set(df):
    return {tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in df.collect()}


def test_merge_log_is_order_free_and_idempotent(spark):
    raw = made_up_feed(spark)
    want = as_set(readings.curate_readings(raw))
    store = readings_store(spark, tempfile.mkdtemp() + "/log")
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    store.merge(halves[1], "b")
    store.merge(halves[0], "a")
    store.merge(halves[1], "b")
    assert as_set(store.current()) == want


def test_csv_roundtrip_keeps_text_and_nulls(spark):
    # made-up text with quotes, commas, spaces, line breaks and non-ASCII letters
    rows = [(1, T(2020, 1, 1, 8, 0, 0, 123456), 1.5, -0.25, 'a "quoted", text'),
            (2, None, None, None, ""), (3, T(2020, 1, 2), float("nan"), 0.0, None),
            (4, T(2020, 1, 3), 1e-300, 2.0, "  Straße\nzwei  ")]
    df = spark.createDataFrame(rows, schemas.CRASH_EVENTS)
    out = tempfile.mkdtemp() + "/csv"
    csv_io.write_csv(df, out)
    assert as_set(csv_io.read_csv(spark, out, schemas.CRASH_EVENTS)) == as_set(df)


def landing_files(spark, raw, folder, parts=6):
    """Write the feed as arrival-ordered files: part k holds the k-th slice of ingested_at."""
    ordered = raw.withColumn("slice", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at")))
    paths = []
    for k in range(1, parts + 1):
        p = os.path.join(folder, f"part-{k:03d}")
        ordered.filter(F.col("slice") == k).drop("slice").coalesce(1).write.parquet(p + ".tmp")
        src = [f for f in os.listdir(p + ".tmp") if f.endswith(".parquet")][0]
        paths.append((os.path.join(p + ".tmp", src), p + ".parquet"))
    return paths


def test_stream_with_restart_equals_batch(spark):
    raw = made_up_feed(spark)
    root = tempfile.mkdtemp()
    land = os.path.join(root, "landing")
    os.makedirs(land)
    staged = landing_files(spark, raw, os.path.join(root, "staging"))
    pipe = FeedPipeline(spark, os.path.join(root, "work"), compact_every=4)
    ckpt = os.path.join(root, "work", "_ckpt")
    for i, (src, dst) in enumerate(staged):
        os.link(src, os.path.join(land, os.path.basename(dst)))
        if i in (2, 5):
            pipe.run(feed_stream(spark, land, max_files_per_trigger=1), ckpt)
    assert as_set(pipe.store.current()) == as_set(readings.curate_readings(raw))
    want_grid = as_set(readings.grid_from_curated(readings.curate_readings(raw)))
    assert as_set(pipe.grid.read()) == want_grid
    batch = pipe.store.log().limit(50)
    pipe.process(batch, 999_999)
    pipe.process(batch, 999_999)
    assert as_set(pipe.grid.read()) == want_grid


def test_windows_and_deltas_after_a_restart_equal_batch(spark):
    raw = made_up_feed(spark, n=12_000)
    # Made-up crashes through all days and midnights; sensor 4 has no readings.
    crashes = [(n, n % 4 + 1, T(2020, 3, 1, 5) + dt.timedelta(minutes=187 * n)) for n in range(32)]
    events = spark.createDataFrame(crashes, "case_id long, sensor_id long, event_time timestamp_ntz")
    root = tempfile.mkdtemp()
    land = os.path.join(root, "landing")
    os.makedirs(land)
    for i, (src, dst) in enumerate(landing_files(spark, raw, os.path.join(root, "staging"), parts=4)):
        os.link(src, os.path.join(land, os.path.basename(dst)))
        if i in (1, 3):  # a new pipeline over the same folder each time
            pipe = FeedPipeline(spark, os.path.join(root, "work"), events, with_deltas=True)
            pipe.run(feed_stream(spark, land, max_files_per_trigger=1))
    rows = windows.crash_window_from_events(events, readings.grid_from_curated(readings.curate_readings(raw)))
    deltas = impact.impact_delta(impact.pair_impact(align.align_on_flag(align.flag_crash_time(rows))))
    assert as_set(pipe.windows.read().select(rows.columns)) == as_set(rows) != set()
    got = {(row.case_id, row.sensor_id): row.delta_value for row in pipe.deltas.read().collect()}
    assert got == pytest.approx({(row.case_id, row.sensor_id): row.delta_value for row in deltas.collect()})
    near = {(row.case_id, row.sensor_id) for row in rows.collect() if abs(row.Time - row.event_time).total_seconds() <= 150}
    assert set(got) == near != set()


def files_of(store):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(store.log_path()) for name in names)


def test_compaction_bounds_the_files_and_changes_no_row(spark):
    raw = made_up_feed(spark)
    want = as_set(readings.curate_readings(raw))
    store = readings_store(spark, tempfile.mkdtemp() + "/log")
    store.merge_batches(raw.withColumn("batch", F.pmod(F.hash("*"), F.lit(1000))), "batch")
    before, files = store.current(), files_of(store)
    assert files > 900 and store.log().count() > len(want)
    store.compact()
    assert files_of(store) <= 8 and store.log().count() == len(want)
    assert as_set(before) == as_set(store.current()) == as_set(store.log()) == want
    store.compact()
    assert as_set(store.log()) == want
    late = raw.limit(5).withColumn("ingested_at", F.expr("ingested_at + INTERVAL 9 DAYS")).withColumn("flow", F.lit(-1.0))
    store.merge(late, "late")
    store.merge(late, "late")
    assert as_set(store.current()) == as_set(readings.curate_readings(raw.union(late)))


@pytest.mark.parametrize("stop_at", ["rows", "switch"])
def test_a_stopped_compaction_loses_nothing(spark, monkeypatch, stop_at):
    raw = made_up_feed(spark, n=500)
    path = tempfile.mkdtemp() + "/log"
    store = readings_store(spark, path)
    store.merge(raw.where("sensor_id = 1"), "a")
    write = store._write

    def stopped(rows, batch_col, to):
        write(rows.where("flow > 100") if stop_at == "rows" else rows, batch_col, to)
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "_write", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.compact()
    again = readings_store(spark, path)
    again.merge(raw, "b")
    assert as_set(again.current()) == as_set(readings.curate_readings(raw))
    again.compact()
    assert as_set(again.log()) == as_set(readings.curate_readings(raw))


def shuffles(df):
    """The shuffles in a query's plan, each with what it deals rows by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("Exchange ")[1] for line in plan.splitlines() if "Exchange " in line]


def test_a_log_of_one_batch_is_read_without_a_shuffle(spark):
    raw = made_up_feed(spark, n=500)
    store = readings_store(spark, tempfile.mkdtemp() + "/log")
    store.merge(raw, "a")
    assert shuffles(store.current()) == [] and as_set(store.current()) == as_set(readings.curate_readings(raw))
    store.merge(raw.limit(5), "b")
    assert shuffles(store.current()) and as_set(store.current()) == as_set(readings.curate_readings(raw))


def test_a_merge_shuffles_its_rows_once_into_ranges_of_time(spark):
    raw = made_up_feed(spark, n=500)
    store = readings_store(spark, tempfile.mkdtemp() + "/log")
    one, = shuffles(store.arranged(raw, "a"))
    several, = shuffles(store.arranged(raw, F.to_date("ingested_at")))
    assert one.startswith("rangepartitioning(ts#") and several.startswith("rangepartitioning(batch#")


def test_replaced_days_are_dealt_by_time_and_emptied_where_no_row_is_left(spark):
    table = DayTable(spark, tempfile.mkdtemp() + "/grid", GRID_SCHEMA, "Time")
    rows = [(1, T(2020, 3, d, h), 5.0, 1) for d in (1, 2) for h in (0, 23)]
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    days = ["2020-03-01", "2020-03-02"]
    by, = shuffles(table.arranged(grid, days))
    assert by.startswith("rangepartitioning(Time#")
    table.replace_days(grid, days)
    table.replace_days(grid.where("Time >= '2020-03-02'"), days[:1])
    assert as_set(table.read()) == set(rows[2:])
