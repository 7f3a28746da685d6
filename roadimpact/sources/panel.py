"""The wide traffic panel: one row per 5-minute step, one column per sensor.

Sensor columns are named ``sensor_<id>``.  The long form has one row per
(step, sensor).  Only the wanted sensors' columns are projected before the
unpivot, so the Parquet scan reads just those columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.functions.timecols import half_year_key

SENSOR_PREFIX = "sensor_"


def sensor_columns(panel: DataFrame) -> dict[int, str]:
    """Map sensor id to its panel column, for every ``sensor_<decimal id>`` column."""
    out = {}
    for name in panel.columns:
        if name.startswith(SENSOR_PREFIX) and name[len(SENSOR_PREFIX):].isdigit():
            out[int(name[len(SENSOR_PREFIX):])] = name
    return out


def panel_to_long(panel: DataFrame, wanted: Iterable[int] | None = None) -> DataFrame:
    """Long rows (Time, sensor_id, value) of the wanted sensors' columns.

    ``wanted`` defaults to every sensor column; ids without a column are
    ignored.  Null cells stay as rows with a null value.
    """
    columns = sensor_columns(panel)
    ids = sorted(columns) if wanted is None else sorted(set(int(i) for i in wanted) & set(columns))
    if not ids:
        return panel.select(F.col("Time"), F.lit(None).cast("long").alias("sensor_id"),
                            F.lit(None).cast("double").alias("value")).limit(0)
    narrow = panel.select(F.col("Time"), *[F.col(columns[i]).cast("double").alias(str(i)) for i in ids])
    long = narrow.unpivot(["Time"], [str(i) for i in ids], "sensor_key", "value")
    return long.select("Time", F.col("sensor_key").cast("long").alias("sensor_id"), "value")


def with_half_year(panel: DataFrame) -> DataFrame:
    return panel.withColumn("half_year", half_year_key("Time"))


def write_by_half_year(panel: DataFrame, path: str) -> None:
    """Store the whole panel partitioned by its half-year key."""
    with_half_year(panel).write.mode("overwrite").partitionBy("half_year").parquet(path)
