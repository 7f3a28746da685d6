"""Whole jobs on small, empty and incomplete tables, and under other time zones."""

import os
import tempfile
import time
import uuid

import pytest
from pyspark.sql import functions as F

from roadimpact import schemas
from roadimpact.plans import inputs, run_jobs
from roadimpact.plans.catalog import JOBS
from roadimpact.session import checkpoint_root

TABLES = {"collisions": schemas.COLLISIONS, "sensor_meta": schemas.SENSOR_META,
          "detector_readings": schemas.DETECTOR_READINGS}


@pytest.fixture(scope="module")
def empty_dir(spark):
    path = tempfile.mkdtemp(prefix="no-rows-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([], "`index` long, Time timestamp_ntz, sensor_1 double").coalesce(1).write.parquet(
        f"{path}/traffic_panel.parquet")
    return path


@pytest.fixture
def zone():
    before = os.environ.get("TZ")

    def use(name):
        os.environ["TZ"] = name
        time.tzset()

    yield use
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_crash_windows_are_alike_in_every_time_zone(spark, sf_small, zone):
    found = []
    for name in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        zone(name)
        found.append(sorted(inputs.window_rows(spark, sf_small).select("case_id", "sensor_id", "value").collect()))
    assert found[0] == found[1] == found[2] and found[0]


@pytest.mark.parametrize("table, column, job", [
    ("collisions", "direction", "crash_sensor_match"), ("collisions", "direction", "stream_crash_match"),
    ("sensor_meta", "Lat", "impact_run"), ("detector_readings", "flow", "impact_run"),
    ("detector_readings", "ingested_at", "readings_stream_ingest"), ("collisions", "tow_away", "impact_run")])
def test_an_absent_column_is_named(spark, sf_small, table, column, job):
    path = tempfile.mkdtemp(prefix="lacks-column-")
    for name in TABLES:
        if name == table:
            spark.read.parquet(f"{sf_small}/{name}.parquet").drop(column).write.parquet(f"{path}/{name}.parquet")
        else:
            os.symlink(f"{sf_small}/{name}.parquet", f"{path}/{name}.parquet")
    with pytest.raises(Exception, match=f"`{column}`"):
        JOBS[job](spark, path).collect()


def test_impact_run_stores_what_each_job_returns(spark, sf_small):
    out = f"{checkpoint_root(spark)}/runs-{uuid.uuid4().hex}"
    first = run_jobs.impact_run(spark, sf_small, out).collect()
    second = run_jobs.impact_run(spark, sf_small, out).collect()
    assert first == second and [r.step for r in first] == list(range(1, 9))
    rows = {r.stage: r.n_rows for r in first}
    assert rows["crash_sensor_match"] == rows["case_sensor_times"]
    assert rows["crash_window"] == rows["crash_time_flag"] == rows["ml_table_build"] > 0
    runs = spark.read.parquet(f"{out}/runs")
    path = runs.orderBy(F.desc("run")).first().path
    assert runs.select("path").distinct().count() == 2
    for name in run_jobs.STAGES:
        stored, alone = spark.read.parquet(f"{path}/{name}"), JOBS[name](spark, sf_small)
        assert stored.columns == alone.columns and stored.count() == alone.count() == rows[name]
        assert stored.exceptAll(alone).isEmpty()


def test_every_reported_crash_is_accounted_for(spark, sf_small):
    found = run_jobs.crash_coverage(spark, sf_small).collect()
    reports = spark.read.parquet(f"{sf_small}/collisions.parquet").select("case_id").distinct().count()
    assert len({r.case_id for r in found}) == len(found) == reports
    deltas = JOBS["impact_delta"](spark, sf_small).groupBy("case_id").count().collect()
    assert {r.case_id: r.n_measured for r in found if r.n_measured} == {r[0]: r[1] for r in deltas}
    assert all((r.status == "measured") == (r.n_measured > 0) and r.n_measured <= r.n_sensors for r in found)
    pairs = JOBS["crash_sensor_match"](spark, sf_small).count()
    assert sum(r.n_sensors for r in found) == pairs and len({r.status for r in found}) >= 4
