"""Jobs over the whole chain: all result tables in one run, and what became of every crash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact.functions.timecols import USABLE_CRASH_FLOOR, ntz_literal
from roadimpact.operators import align, crashes, impact, model, spatial
from roadimpact.plans import inputs
from roadimpact.session import new_work_dir
from roadimpact.sources.tables import read_or_empty

STAGES = ["crash_sensor_match", "case_sensor_times", "crash_window", "crash_time_flag", "impact_delta",
          "impact_profile", "recovery_time", "ml_table_build"]


def run_all(spark: SparkSession, data_dir: str, path: str) -> dict[str, DataFrame]:
    """Computes every result table once, each from the stored ones before it, into the new folder ``path``."""
    t = inputs.load(spark, data_dir)
    tables: dict[str, DataFrame] = {}

    def keep(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        tables[name] = spark.read.schema(rows.schema).parquet(f"{path}/{name}")
        return tables[name]

    pairs = keep("crash_sensor_match", spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"]))
    keep("case_sensor_times", spatial.case_sensor_times(pairs, t["collisions"]))
    window = keep("crash_window", inputs.window_rows(spark, data_dir, pairs))
    aligned = align.align_on_flag(keep("crash_time_flag", align.flag_crash_time(window)))
    effects = inputs.stored(spark, impact.pair_impact(aligned))
    keep("impact_delta", impact.impact_delta(effects))
    keep("impact_profile", impact.impact_profile(aligned))
    keep("recovery_time", impact.recovery_time(effects))
    keep("ml_table_build", model.model_table(window, t["collisions"]))
    return tables


def impact_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the whole chain from the raw tables and reports the rows and cases of each stored table.

    Each run writes its tables to a folder of its own and adds
    adds their counts and folder to ``out_dir/runs`` once all are complete; the
    highest ``run`` there is the one in use.  So readers never meet half a run, and
    an interrupted one leaves the tables of the last in place.
    """
    out_dir = out_dir or new_work_dir(spark, "impact-run")
    finished = read_or_empty(spark, f"{out_dir}/runs", "run int").agg(F.max("run")).first()[0] or 0
    path = new_work_dir(spark, "impact-run-tables")
    tables = run_all(spark, data_dir, path)
    rows = []
    for step, name in enumerate(STAGES, start=1):
        cases = F.count_distinct("case_id") if "case_id" in tables[name].columns else F.lit(None).cast("long")
        rows.append((step, name, *tables[name].agg(F.count(F.lit(1)), cases).first()))
    counts = spark.createDataFrame(rows, "step int, stage string, n_rows bigint, n_cases bigint")
    (counts.select(F.lit(finished + 1).alias("run"), F.lit(path).alias("path"), "*").coalesce(1)
     .write.mode("append").parquet(f"{out_dir}/runs"))
    return counts


def crash_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each reported crash's effect could be measured and, if not, what was missing first."""
    t = inputs.load(spark, data_dir)
    pairs = inputs.stored(spark, spatial.match_crashes_to_sensors(t["collisions"], t["sensor_meta"]))
    flagged = inputs.stored(spark, align.flag_crash_time(inputs.window_rows(spark, data_dir, pairs)))
    deltas = impact.impact_delta(impact.pair_impact(align.align_on_flag(flagged)))
    sensors = pairs.groupBy("case_id").agg(F.count(F.lit(1)).alias("n_sensors"))
    flags = flagged.groupBy("case_id").agg(F.max("isCaseTime").alias("flag"))
    measured = deltas.groupBy("case_id").agg(F.count(F.lit(1)).alias("n_measured"))
    cases = (crashes.crash_events(t["collisions"]).select("case_id", "event_time")
             .join(sensors, "case_id", "left").join(flags, "case_id", "left").join(measured, "case_id", "left"))
    status = (F.when(F.col("event_time").isNull(), "no_time")
              .when(F.col("event_time") < ntz_literal(USABLE_CRASH_FLOOR), "before_2017")
              .when(F.col("n_sensors").isNull(), "no_sensor")
              .when(F.col("flag").isNull(), "no_readings")
              .when(F.col("flag") == 0, "no_crash_reading")
              .when(F.col("n_measured").isNull(), "no_baseline")
              .otherwise("measured"))
    none = F.lit(0).cast("long")
    return cases.select("case_id", status.alias("status"), F.coalesce("n_sensors", none).alias("n_sensors"),
                        F.coalesce("n_measured", none).alias("n_measured"))
