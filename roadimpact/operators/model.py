"""The traffic model: window readings joined with crash attributes, one-hot encoded, OLS.

Categorical attributes get one level per distinct text, null a level of its
own; numerics are population (text read as a number), distance,
killed_victims, party_count and collision_severity.  The features are encoded
by a Spark ML pipeline (indexers, one-hot encoders, assembler).

The model is ordinary least squares with an intercept and no
regularisation.  Spark ML's normal-equation solver refuses a singular design
and falls back to an iterative solver whose fitted values are approximate;
with few crashes and many attribute levels the design often is singular.  So
the fit accumulates the normal equations X'X and X'y in one distributed
aggregate over the distinct encoded rows (all rows of a crash share its
attributes, so there are at most as many as crashes) and solves the small
(p + 1) x (p + 1) system on the driver with a pseudo-inverse.  The fitted
values are the exact least-squares projection, unique even where the
coefficients are not.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact.functions.numeric import is_finite
from roadimpact.functions.timecols import event_time_from_text
from roadimpact.operators.crashes import distinct_reports
from roadimpact.schemas import CATEGORICAL_ATTRIBUTES, MODEL_TABLE_ATTRIBUTES, NUMERIC_ATTRIBUTES

# Stand-in text for a missing category, so null is an ordinary level.
NULL_LEVEL = "\u0000null"


def model_table(window: DataFrame, collisions: DataFrame) -> DataFrame:
    """Window rows joined with their case's attributes and crash time."""
    attrs = distinct_reports(collisions.select("case_id", "collision_date", "collision_time",
                                               *MODEL_TABLE_ATTRIBUTES))
    attrs = attrs.withColumn("event_time", event_time_from_text("collision_date", "collision_time"))
    return (window.select("case_id", "sensor_id", "Time", "value")
            .join(attrs, "case_id")
            .select("case_id", "sensor_id", "Time", "value", *MODEL_TABLE_ATTRIBUTES, "event_time"))


def numeric_features() -> list[str]:
    return ["population_num"] + NUMERIC_ATTRIBUTES[1:]


def usable_training_rows(table: DataFrame) -> DataFrame:
    """Rows with a finite label and every numeric feature finite (population parsed)."""
    t = table.withColumn("population_num", F.col("population").try_cast("double"))
    ok = is_finite("value")
    for c in numeric_features():
        ok = ok & is_finite(F.col(c).cast("double"))
    return t.filter(ok)


def with_levels(df: DataFrame, categorical: list[str]) -> DataFrame:
    for c in categorical:
        df = df.withColumn(f"{c}_level", F.coalesce(F.col(c).cast("string"), F.lit(NULL_LEVEL)))
    return df


def fit_encoder(leveled: DataFrame, categorical: list[str] | None = None,
                numeric: list[str] | None = None) -> PipelineModel:
    """Fitted indexers, one-hot encoders and the assembler.

    Null is mapped to a level of its own before indexing, and each block drops
    its least frequent level, so the blocks and the intercept span the same
    space as all level indicators.  A column with a single level therefore
    has an empty block (it is constant, the intercept covers it) and is left
    out of the encoder, which would refuse it.
    """
    categorical = CATEGORICAL_ATTRIBUTES if categorical is None else categorical
    numeric = numeric_features() if numeric is None else numeric
    stages: list = []
    varying: list[str] = []
    if categorical:
        indexer = StringIndexer(inputCols=[f"{c}_level" for c in categorical],
                                outputCols=[f"{c}_idx" for c in categorical],
                                stringOrderType="frequencyDesc", handleInvalid="error").fit(leveled)
        stages.append(indexer)
        varying = [c for c, labels in zip(categorical, indexer.labelsArray) if len(labels) >= 2]
        if varying:
            stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in varying],
                                        outputCols=[f"{c}_vec" for c in varying],
                                        dropLast=True, handleInvalid="error").fit(indexer.transform(leveled)))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in varying] + numeric,
                                  outputCol="features", handleInvalid="error"))
    return PipelineModel(stages)


class LeastSquaresFit:
    """Intercept and coefficients of an OLS fit over an array column of features."""

    def __init__(self, intercept: float | None, coefficients: list[float], n: int):
        self.intercept = intercept
        self.coefficients = coefficients
        self.n = n

    def predict_column(self, features: str = "x") -> Column:
        out = F.lit(self.intercept).cast("double")
        for i, b in enumerate(self.coefficients):
            if b != 0.0:
                out = out + F.col(features)[i] * F.lit(b)
        return out

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "coefficients": self.coefficients, "n": self.n})


def fit_least_squares(rows: DataFrame, features: str = "x", label: str = "value",
                      rcond: float = 1e-11) -> LeastSquaresFit:
    """OLS with intercept of ``label`` on the array column ``features``.

    Rows are first reduced to the distinct feature rows with their count and
    label sum.  X'X and X'y are then summed from the non-zero entries of each
    row (one-hot blocks are sparse: one entry per block), keyed by (i, j), so
    the result is (p + 1)^2 numbers whatever the row count.  The system is
    Jacobi-scaled and solved with a pseudo-inverse: the minimum-norm solution
    when the design is singular.  Without rows there is no intercept and no
    coefficient, and every prediction is null.
    """
    first = rows.select(F.size(features).alias("p")).first()
    if first is None:
        return LeastSquaresFit(None, [], 0)
    p = int(first["p"])
    grouped = rows.groupBy(features).agg(F.count(F.lit(1)).cast("double").alias("n"),
                                         F.sum(label).alias("sy"))
    with_one = grouped.select(F.concat(F.array(F.lit(1.0)), F.col(features)).alias("z"), "n", "sy")
    left = (with_one.select(F.posexplode("z").alias("i", "vi"), "z", "n", "sy")
            .filter(F.col("vi") != 0.0))
    xty = left.groupBy("i").agg(F.sum(F.col("vi") * F.col("sy")).alias("b"))
    pairs = (left.select("i", "vi", "n", F.posexplode("z").alias("j", "vj"))
             .filter((F.col("vj") != 0.0) & (F.col("j") >= F.col("i"))))
    xtx = pairs.groupBy("i", "j").agg(F.sum(F.col("n") * F.col("vi") * F.col("vj")).alias("g"))
    gram = np.zeros((p + 1, p + 1))
    rhs = np.zeros(p + 1)
    for r in xtx.collect():
        gram[r["i"], r["j"]] = gram[r["j"], r["i"]] = r["g"]
    for r in xty.collect():
        rhs[r["i"]] = r["b"]
    diag = np.diag(gram)
    scale = np.where(diag > 0, 1.0 / np.sqrt(np.where(diag > 0, diag, 1.0)), 0.0)
    scaled = gram * scale[:, None] * scale[None, :]
    beta = scale * (np.linalg.pinv(scaled, rcond=rcond, hermitian=True) @ (scale * rhs))
    return LeastSquaresFit(float(beta[0]), [float(b) for b in beta[1:]], int(round(gram[0, 0])))


class ValueModel:
    """The fitted encoding pipeline plus the least-squares fit on its vectors."""

    def __init__(self, encoder: PipelineModel, fit: LeastSquaresFit, categorical: list[str]):
        self.encoder = encoder
        self.fit = fit
        self.categorical = categorical

    def transform(self, rows: DataFrame) -> DataFrame:
        encoded = self.encoder.transform(with_levels(rows, self.categorical))
        with_x = encoded.withColumn("x", vector_to_array("features"))
        return with_x.withColumn("prediction", self.fit.predict_column("x"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder (Spark ML format) and the coefficients (JSON) under ``path``."""
        self.encoder.write().overwrite().save(f"{path}/encoder")
        spark.createDataFrame([(self.fit.to_json(), self.categorical)], "fit string, categorical array<string>") \
            .coalesce(1).write.mode("overwrite").json(f"{path}/fit")


def fit_value_model(train: DataFrame, categorical: list[str] | None = None,
                    numeric: list[str] | None = None) -> ValueModel:
    """Fit the encoder and the OLS of ``value`` with an intercept, no regularisation."""
    categorical = CATEGORICAL_ATTRIBUTES if categorical is None else categorical
    leveled = with_levels(train, categorical)
    encoder = fit_encoder(leveled, categorical, numeric)
    x = encoder.transform(leveled).select(vector_to_array("features").alias("x"), "value")
    return ValueModel(encoder, fit_least_squares(x, "x", "value"), categorical)


def feature_vectors(table: DataFrame) -> DataFrame:
    """The model's feature vectors of the usable rows, as arrays, with the label."""
    train = with_levels(usable_training_rows(table), CATEGORICAL_ATTRIBUTES)
    fitted = fit_encoder(train)
    return (fitted.transform(train)
            .select("case_id", "sensor_id", "Time", vector_to_array("features").alias("features"),
                    F.col("value").alias("label")))


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """n, RMSE and in-sample R2 (null when all labels are equal), in one aggregate."""
    err = F.col("value") - F.col("prediction")
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    sst = F.var_pop("value") * n
    return predictions.agg(n.alias("n"), F.sqrt(sse / n).alias("rmse"),
                           F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"))
