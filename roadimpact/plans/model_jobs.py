"""Traffic model jobs: the training table, feature vectors, fits and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact.operators import crashes, forecast, model, readings, traffic_forecast as flow_model
from roadimpact.plans import inputs
from roadimpact.plans.outputs import published, report
from roadimpact.schemas import MODEL_TABLE_ATTRIBUTES
from roadimpact.session import new_work_dir


def ml_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash window readings joined with their crash's attributes."""
    t = inputs.load(spark, data_dir)
    return published(model.model_table(inputs.window_rows(spark, data_dir), t["collisions"]), "model-table")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot blocks and numerics of every usable training row."""
    return model.feature_vectors(ml_table_build(spark, data_dir))


def _fit(spark: SparkSession, data_dir: str, categorical=None, numeric=None, save: bool = True):
    # The fit makes several passes (level counts, normal equations, fitted
    # values); all read the stored table instead of recomputing the windows.
    table = ml_table_build(spark, data_dir)
    train = model.usable_training_rows(table)
    fitted = model.fit_value_model(train, categorical, numeric)
    if save:
        path = new_work_dir(spark, "value-model")
        fitted.save(spark, f"{path}/model")
        report(spark, path, rows_used=fitted.fit.n, rows_left_out=table.count() - fitted.fit.n)
    return train, fitted


def value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of window traffic on crash attributes; the fitted value of every training row."""
    train, fitted = _fit(spark, data_dir)
    return fitted.transform(train).select("case_id", "sensor_id", "Time", "value", "prediction")


def value_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample n, RMSE and R2 of the traffic model."""
    return model.regression_metrics(value_regression(spark, data_dir))


def value_regression_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of window traffic on the five numeric attributes, with its coefficients and R2."""
    train, fitted = _fit(spark, data_dir, categorical=[], save=False)
    coef = fitted.fit.coefficients or [None] * 5
    metrics = model.regression_metrics(fitted.transform(train))
    names = ["coef_population", "coef_distance", "coef_killed_victims", "coef_party_count",
             "coef_collision_severity"]
    return metrics.select("n", F.lit(fitted.fit.intercept).cast("double").alias("intercept"),
                          *[F.lit(c).cast("double").alias(nm) for c, nm in zip(coef, names)], "r2")


def impact_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast effect of the latest fifth of the crashes, by a model trained on the earlier ones."""
    collisions = inputs.load(spark, data_dir)["collisions"]
    pairs = inputs.stored(spark, inputs.deltas(spark, data_dir))
    return forecast_later_cases(pairs, collisions)


def forecast_later_cases(pairs: DataFrame, collisions: DataFrame) -> DataFrame:
    """Trains on the pairs of the earlier cases, forecasts those of the later ones; no rows when no case trains.

    The model, and its error and R2 over the forecast pairs, stay in a work folder.
    """
    spark = pairs.sparkSession
    cases = pairs.select("case_id").distinct().join(crashes.crash_events(collisions), "case_id")
    split = forecast.split_in_time(cases.select("case_id", "event_time"))
    attributes = crashes.case_attributes(collisions, MODEL_TABLE_ATTRIBUTES)
    rows = inputs.stored(spark, forecast.with_inputs(
        pairs.select("case_id", "sensor_id", "pre_mean", "delta_value").join(split, "case_id").join(attributes, "case_id")))
    columns = ["case_id", "sensor_id", "delta_value", "prediction"]
    train, later = rows.where("trains"), rows.where("not trains")
    if train.isEmpty():
        return train.withColumn("prediction", F.lit(0.0)).select(*columns)
    path = new_work_dir(spark, "impact-forecast")
    fitted = forecast.fit(train)
    fitted.save(f"{path}/model")
    scored = fitted.transform(later).select(*columns)
    metrics = model.regression_metrics(scored.withColumnRenamed("delta_value", "value")).first()
    report(spark, path, **metrics.asDict())
    return scored


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's traffic on the last fifth of the days, forecast an hour ahead; its error stays in a report."""
    path = new_work_dir(spark, "traffic-forecast")
    readings.five_minute_flow(inputs.load(spark, data_dir)["detector_readings"]).write.parquet(f"{path}/grid")
    grid = spark.read.parquet(f"{path}/grid")
    day = flow_model.first_scored_day(grid)
    if day is None:
        return grid.limit(0).select("sensor_id", "Time", "value", F.lit(0.0).alias("prediction"))
    flow_model.forecast(grid, day).write.parquet(f"{path}/rows")
    scored = spark.read.parquet(f"{path}/rows")
    report(spark, path, **model.regression_metrics(scored).first().asDict())
    return scored
