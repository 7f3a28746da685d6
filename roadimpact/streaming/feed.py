"""Streaming jobs over the sensor feed.

A micro-batch of raw feed rows goes through these steps, each idempotent:

1. merge into the curated readings log (``KeyedLog``, partition per batch),
   which is compacted after every hundredth batch;
2. recompute the 5-minute values of the days the batch touched, from the
   curated rows of those days, and replace those days;
3. recompute the crash-window rows of those days against the static crash
   pairs and replace those days;
4. recompute impact deltas of crashes whose windows reach those days and
   replace their crash days.

Work per batch grows with the days it touches, not with the whole history,
and a row arriving days late simply touches an older day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadimpact import schemas
from roadimpact.functions.timecols import five_minute_mark
from roadimpact.operators import align, crashes, impact, readings, spatial, windows
from roadimpact.plans.feed_jobs import readings_store
from roadimpact.plans.inputs import load
from roadimpact.session import new_work_dir, prepare
from roadimpact.sources import tables
from roadimpact.streaming.daytable import DayTable, on_days

GRID_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType()), T.StructField("Time", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()), T.StructField("n_samples", T.LongType())])
WINDOW_SCHEMA = T.StructType([
    T.StructField("Time", T.TimestampNTZType()), T.StructField("value", T.DoubleType()),
    T.StructField("case_id", T.LongType()), T.StructField("sensor_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType())])
DELTA_SCHEMA = T.StructType([
    T.StructField("case_id", T.LongType()), T.StructField("sensor_id", T.LongType()),
    T.StructField("pre_mean", T.DoubleType()), T.StructField("post_mean", T.DoubleType()),
    T.StructField("delta_value", T.DoubleType()), T.StructField("event_time", T.TimestampNTZType())])


def feed_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of files arriving in ``path`` (optionally matching a glob)."""
    reader = spark.readStream.schema(schemas.DETECTOR_READINGS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _shift(days: list[str], deltas: range) -> list[str]:
    out = set()
    for d in days:
        base = dt.date.fromisoformat(d)
        for k in deltas:
            out.add((base + dt.timedelta(days=k)).isoformat())
    return sorted(out)


class FeedPipeline:
    """State of the incremental feed pipeline under one work folder."""

    def __init__(self, spark: SparkSession, work_dir: str, pair_events: DataFrame | None = None,
                 with_windows: bool = False, with_deltas: bool = False, compact_every: int = 100):
        self.spark = spark
        self.work_dir = work_dir
        self.store = readings_store(spark, f"{work_dir}/curated")
        self.grid = DayTable(spark, f"{work_dir}/grid", GRID_SCHEMA, "Time")
        self.windows = DayTable(spark, f"{work_dir}/windows", WINDOW_SCHEMA, "Time")
        self.deltas = DayTable(spark, f"{work_dir}/deltas", DELTA_SCHEMA, "event_time")
        self.with_windows = with_windows or with_deltas
        self.with_deltas = with_deltas
        self.compact_every = compact_every
        if self.with_windows:
            if pair_events is None:
                raise ValueError("window outputs need the crash pairs")
            pair_events.write.mode("overwrite").parquet(f"{work_dir}/pair_events")
            self.pair_events_path = f"{work_dir}/pair_events"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch, f"{batch_id:012d}")
        if (batch_id + 1) % self.compact_every == 0:
            self.store.compact()
        days = [r["d"].isoformat() for r in batch.select(F.to_date(five_minute_mark("ts")).alias("d")).distinct().collect()]
        if not days:
            return
        curated = self.store.current(_shift(days, range(-1, 1)))
        self.grid.replace_days(readings.grid_from_curated(curated), days)
        if not self.with_windows:
            return
        pair_events = self.spark.read.parquet(self.pair_events_path)
        grid_rows = self.grid.read(days)
        self.windows.replace_days(windows.crash_window_from_events(pair_events, grid_rows), days)
        if not self.with_deltas:
            return
        event_days = _shift(days, range(-1, 2))
        rows = (self.windows.read(_shift(event_days, range(-1, 2)))
                .filter(on_days("event_time", event_days)))
        event_times = pair_events.select("case_id", "event_time").distinct()
        delta = impact.impact_delta(impact.pair_impact(align.align_on_flag(align.flag_crash_time(rows))))
        self.deltas.replace_days(delta.join(event_times, "case_id"), event_days)

    def run(self, source: DataFrame, checkpoint: str | None = None) -> None:
        query = (source.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint or f"{self.work_dir}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def _static_pair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    pairs = spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"])
    return windows.pair_events(pairs, crashes.crash_events(t["collisions"]))


def _run_feed(spark: SparkSession, data_dir: str, name: str, **kw) -> FeedPipeline:
    prepare(spark)
    work = new_work_dir(spark, name)
    pe = _static_pair_events(spark, data_dir) if (kw.get("with_windows") or kw.get("with_deltas")) else None
    pipe = FeedPipeline(spark, work, pe, **kw)
    pipe.run(feed_stream(spark, tables.stream_path(spark, data_dir, "detector_readings",
                                                     schemas.DETECTOR_READINGS.fieldNames())))
    return pipe


def readings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the curated readings table; return the table."""
    return _run_feed(spark, data_dir, "readings-stream").store.current()


def stream_5min_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep 5-minute flow per sensor current; return it."""
    return _run_feed(spark, data_dir, "flow-stream").grid.read()


def stream_crash_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep the crash windows current; return them."""
    return _run_feed(spark, data_dir, "windows-stream", with_windows=True).windows.read()


def stream_impact_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep crash impact deltas current; return them."""
    pipe = _run_feed(spark, data_dir, "delta-stream", with_deltas=True)
    return pipe.deltas.read().drop("event_time")
