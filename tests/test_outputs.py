"""Jobs leave their result tables in the work folder and return the same rows."""

import glob

from roadimpact import schemas
from roadimpact.plans import crash_jobs
from roadimpact.plans.outputs import published
from roadimpact.session import checkpoint_root
from roadimpact.sources import csv as csv_io


def test_published_rows_equal_their_csv_copy(spark):
    rows = spark.range(0, 1000, 1, 4).selectExpr("id", "if(id % 7 = 0, null, concat(' a,', id)) word")
    table = published(rows, "made-rows", csv=True, one_file=True)
    path = table.inputFiles()[0].rsplit("/rows/", 1)[0]
    assert sorted(table.collect()) == sorted(rows.collect())
    assert sorted(csv_io.read_csv(spark, f"{path}/csv", rows.schema).collect(), key=lambda r: r.id) == rows.collect()
    assert len(glob.glob(f"{path.removeprefix('file:').replace('///', '/')}/csv/*.csv")) == 1


def test_no_rows_can_be_published(spark):
    assert published(spark.range(0), "no-rows", csv=True).count() == 0


def test_quarantine_lies_beside_the_events(spark, sf_small):
    out = f"{checkpoint_root(spark)}/events-and-quarantine"
    events, quarantine = crash_jobs.publish_crash_events(spark, sf_small, out)
    assert events.columns == schemas.CRASH_EVENTS.names
    assert spark.read.parquet(f"{out}/crash_quarantine").count() == quarantine.count() > 0
