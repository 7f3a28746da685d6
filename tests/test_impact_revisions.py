"""Revisions of crash deltas: a hand-made history, and every day of a feed against the plain job."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from roadimpact import schemas
from roadimpact.plans import inputs, revision_jobs
from roadimpact.session import checkpoint_root

CRASH = dt.datetime(2020, 3, 2, 23, 50)


def day(n):
    return dt.date(2020, 3, n)


@pytest.fixture
def history(spark):
    """A made-up feed of one sensor: a late reading, a sample withdrawn and sent again, copies and a far reading."""
    def reading(minutes, flow, delivered):
        return (7, CRASH + dt.timedelta(minutes=minutes), flow, 0.1, 60.0, dt.datetime(2020, 3, delivered, 12))

    rows = [reading(-10, 60.0, 3), reading(0, 48.0, 3), reading(0, 48.0, 3), reading(-15, 57.0, 5),
            reading(-15, 57.0, 6), reading(0, None, 7), reading(0, 48.0, 9), reading(600, 1.0, 10)]
    pairs = spark.createDataFrame([(1, 7, CRASH), (2, 8, CRASH)], "case_id long, sensor_id long, event_time timestamp_ntz")
    return spark.createDataFrame(rows, schemas.DETECTOR_READINGS), pairs


def new_store(spark, pairs):
    return revision_jobs.ImpactRevisions(spark, f"{checkpoint_root(spark)}/revisions-{uuid.uuid4().hex}", pairs)


def test_a_delta_appears_moves_goes_and_returns(spark, history):
    feed, pairs = history
    expected = [(1, 7, day(3), 1, -12.0), (1, 7, day(5), 2, -10.5), (1, 7, day(7), 3, None), (1, 7, day(9), 4, -10.5)]
    at_once, daily = new_store(spark, pairs), new_store(spark, pairs)
    at_once.process(feed, day(1), day(10))
    assert sorted(map(tuple, at_once.log().collect())) == expected
    for n in (3, 4, 5, 6, 7):
        daily.process(feed, day(n))
    assert daily.current().count() == 0
    for n in (8, 9, 10, 5, 7, 3):  # the last three once more
        daily.process(feed, day(n))
    assert sorted(map(tuple, daily.log().collect())) == expected
    assert daily.current().collect() == at_once.current().collect() == [(1, 7, -10.5)]


def test_each_day_equals_the_plain_job_on_the_feed_so_far(spark, sf_small):
    data_dir = os.path.join(os.path.dirname(sf_small), "sf0.01")
    log = revision_jobs.impact_revisions(spark, data_dir).collect()
    assert len({(r.case_id, r.sensor_id, r.day) for r in log}) == len(log)
    feed = spark.read.parquet(f"{data_dir}/detector_readings.parquet")
    days = sorted({r.day for r in log})
    assert len(days) > 3
    for last in (days[len(days) // 3], days[-2], dt.date(2021, 1, 1)):
        path = tempfile.mkdtemp(prefix="feed-so-far-")
        for name in ("collisions", "sensor_meta"):
            os.symlink(f"{data_dir}/{name}.parquet", f"{path}/{name}.parquet")
        feed.where(F.to_date("ingested_at") <= F.lit(last)).write.parquet(f"{path}/detector_readings.parquet")
        expected = {(r.case_id, r.sensor_id): r.delta_value for r in inputs.deltas(spark, path).collect()}
        state = {}
        for r in sorted((r for r in log if r.day <= last), key=lambda r: r.revision):
            state[r.case_id, r.sensor_id] = r.delta_value
        assert {pair: delta for pair, delta in state.items() if delta is not None} == pytest.approx(expected, abs=1e-5)


def test_readings_are_shuffled_before_they_are_repeated_by_day(spark, history):
    feed, pairs = history
    delivered = revision_jobs.deliveries(feed, pairs)
    assert delivered.count() == 7  # not the one ten hours after the crash
    late = feed.withColumn("ts", F.expr("ts + INTERVAL 50 MINUTES")).where("flow = 48")
    assert revision_jobs.deliveries(late, pairs).count() == 0
    touched = delivered.select("case_id", F.to_date("value.ingested_at").alias("day")).distinct()
    found = revision_jobs.deltas_by_day(delivered, inputs.stored(spark, touched))
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [line.split("Exchange ")[1] for line in plan.splitlines() if "Exchange hashpartitioning(case_id" in line]
    assert dealt and not any("day#" in by for by in dealt)
