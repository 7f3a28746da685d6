"""Result tables that jobs leave behind for people and other tools."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from roadimpact.session import new_work_dir
from roadimpact.sources import csv as csv_io

log = logging.getLogger(__name__)


def report(spark: SparkSession, path: str, **figures: object) -> None:
    """Leaves a job's figures as one line of JSON in ``path/report``, and logs them."""
    line = json.dumps(figures)
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(f"{path}/report")
    log.info("%s: %s", path, line)


def published(rows: DataFrame, name: str, csv: bool = False, one_file: bool = False) -> DataFrame:
    """``rows`` written to a fresh work folder and read back, with their number in a report beside them.

    The rows are stored as Parquet in ``rows``.  A CSV copy in ``csv`` is made
    from the stored rows, so that with ``one_file`` a single task copies finished
    rows but computes none.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, name)
    rows.write.parquet(f"{path}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{path}/rows")
    if csv:
        csv_io.write_csv(table, f"{path}/csv", single_file=one_file)
    report(spark, path, table=name, rows=table.count())
    return table
