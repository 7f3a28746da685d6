"""Jobs over the wide traffic panel."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact.operators import crashes, ordering, spatial, windows
from roadimpact.plans.inputs import load
from roadimpact.plans.outputs import published
from roadimpact.session import new_work_dir, prepare
from roadimpact.sources import panel as panel_io
from roadimpact.sources import tables


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.read_traffic_panel(spark, data_dir)


def panel_to_long(spark: SparkSession, data_dir: str, wanted: Iterable[int] | None = None) -> DataFrame:
    """Long (Time, sensor_id, value) rows of the wanted panel columns (default all)."""
    return panel_io.panel_to_long(_panel(spark, data_dir), wanted)


def half_year_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel stored by half year; returns each row's partition key."""
    panel, path = _panel(spark, data_dir), new_work_dir(spark, "panel-by-half-year")
    panel_io.write_by_half_year(panel, path)
    schema = panel_io.with_half_year(panel).schema
    return spark.read.schema(schema).parquet(path).select("index", "Time", "half_year")


def panel_index_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows numbered in time order and stored as two halves by row count, with all sensor columns."""
    halves = ordering.ordered_halves(_panel(spark, data_dir), [F.col("Time").asc()]).drop("index")
    path = new_work_dir(spark, "panel-halves")
    halves.write.partitionBy("part").parquet(path)
    return spark.read.schema(halves.schema).parquet(path).select("Time", "row_index", "part")


def crash_window_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash windows cut from the wide panel's columns of the matched sensors.

    The matched sensor ids (at most one per panel column) are read first so
    the panel scan projects only their columns.
    """
    t = load(spark, data_dir)
    panel = _panel(spark, data_dir)
    pairs = spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"])
    columns = panel_io.sensor_columns(panel)
    have = pairs.select("ID").distinct().filter(F.col("ID").isin(list(columns)))
    wanted = [r["ID"] for r in have.collect()]
    long = panel_io.panel_to_long(panel, wanted)
    events = crashes.crash_events(t["collisions"])
    rows = windows.crash_window(pairs, events, long).select("Time", "value", "case_id", "sensor_id")
    return published(rows, "crash-window-panel", csv=True)
