"""Forecasts of every sensor's traffic an hour ahead.

A reading is forecast from the usual value at its clock time and from how far the
sensor was off its usual value an hour before.  Usual values are means over the
training days, on working days and weekends apart, as specific to the sensor as
they allow.  Both weigh as much as a linear regression over the training days finds
best.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadimpact.functions.timecols import epoch_seconds, ntz_literal
from roadimpact.session import new_work_dir

AHEAD_S = 3600
DAY_SECONDS = 86_400


def first_scored_day(grid: DataFrame, share: float = 0.2) -> dt.date | None:
    """First of the last ``share`` of the calendar days that have readings."""
    days = sorted(row[0] for row in grid.select(F.to_date("Time")).distinct().collect())
    scored = int(share * len(days) + 1e-9)
    return days[-scored] if scored else None


def with_inputs(grid: DataFrame, scored_from: dt.date, ahead_s: int = AHEAD_S) -> DataFrame:
    """Readings with their ``usual`` value and how far ``off`` its own the sensor was ``ahead_s`` before.

    Readings that both depend on lie a whole number of ``step`` apart, so one
    shuffle by sensor and phase serves all but the means over all sensors.
    """
    step = math.gcd(ahead_s, DAY_SECONDS)
    seconds = epoch_seconds("Time")
    known = F.when(F.col("Time") < ntz_literal(f"{scored_from} 00:00:00"), F.col("value"))
    rows = (grid.select("sensor_id", "Time", "value").withColumn("phase", seconds % F.lit(step))
            .repartition("sensor_id", "phase")
            .withColumn("weekend", F.weekday("Time") >= 5).withColumn("clock", seconds % F.lit(DAY_SECONDS)))
    usual = [F.avg(known).over(Window.partitionBy("sensor_id", "phase", *keys)) for keys in (["clock", "weekend"], ["clock"])]
    train = grid.select((seconds % F.lit(DAY_SECONDS)).alias("clock"), known.alias("value")).where("value is not null")
    by_clock = train.groupBy("clock").agg(F.avg("value").alias("usual_all"))
    overall = F.lit(train.agg(F.avg("value")).first()[0])
    before = Window.partitionBy("sensor_id", "phase").orderBy(seconds).rangeBetween(-ahead_s, -ahead_s)
    return (rows.withColumn("usual", F.coalesce(*usual)).join(F.broadcast(by_clock), "clock", "left")
            .withColumn("usual", F.coalesce("usual", "usual_all", overall))
            .withColumn("off", F.coalesce(F.first(F.col("value") - F.col("usual")).over(before), F.lit(0.0)))
            .select("sensor_id", "Time", "value", "usual", "off"))


def forecast(grid: DataFrame, scored_from: dt.date, ahead_s: int = AHEAD_S) -> DataFrame:
    """``sensor_id, Time, value, prediction`` of all readings from ``scored_from`` on.

    The model's inputs are stored, since the fit and the forecasts all read them.
    """
    spark = grid.sparkSession
    path = new_work_dir(spark, "forecast-inputs")
    with_inputs(grid, scored_from, ahead_s).write.parquet(path)
    rows = spark.read.parquet(path)
    start = ntz_literal(f"{scored_from} 00:00:00")
    model = Pipeline(stages=[VectorAssembler(inputCols=["usual", "off"], outputCol="inputs"),
                             LinearRegression(featuresCol="inputs", labelCol="value")]).fit(rows.where(F.col("Time") < start))
    return model.transform(rows.where(F.col("Time") >= start)).select("sensor_id", "Time", "value", "prediction")
