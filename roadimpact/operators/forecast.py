"""Forecasts of a crash's effect from what is known when it happens.

Boosted trees over the crash's attributes, its hour of day and the traffic just
before it.  Each attribute and the hour enter as the mean effect of their level
among the training pairs, drawn towards the overall mean where a level is rare;
unseen levels get the overall mean.  A null is a level of its own.  Numbers also
enter as such; where one is missing or no number, it becomes a value below all
real ones, which the trees can split off.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.functions.numeric import is_finite
from roadimpact.operators.model import NULL_LEVEL
from roadimpact.operators.ordering import dense_row_index
from roadimpact.schemas import CATEGORICAL_ATTRIBUTES, NUMERIC_ATTRIBUTES

MISSING_NUMBER = -1e12
TRAINING_SHARE = 0.8
LEVELS = CATEGORICAL_ATTRIBUTES + ["crash_hour"]
NUMBERS = NUMERIC_ATTRIBUTES + ["pre_mean"]


def split_in_time(cases: DataFrame, share: float = TRAINING_SHARE) -> DataFrame:
    """Adds ``trains``: true for the first ``share`` of the cases by event_time, then case_id."""
    ordered = dense_row_index(cases, [F.col("event_time").asc(), F.col("case_id").asc()], "_nth", "_cases")
    return ordered.withColumn("trains", F.col("_nth") <= F.floor(F.col("_cases") * F.lit(share))).drop("_nth", "_cases")


def with_inputs(pairs: DataFrame) -> DataFrame:
    """Adds the model's inputs to rows with the attributes, event_time and pre_mean of a pair."""
    levels = {"crash_hour": F.hour("event_time").cast("string")}
    levels |= {c: F.col(c).cast("string") for c in CATEGORICAL_ATTRIBUTES}
    numbers = {c: F.col(c).try_cast("double") for c in NUMBERS}
    return pairs.select(
        "*", *[F.coalesce(levels[c], F.lit(NULL_LEVEL)).alias(f"{c}_level") for c in LEVELS],
        *[F.when(is_finite(numbers[c]), numbers[c]).otherwise(F.lit(MISSING_NUMBER)).alias(f"{c}_number")
          for c in NUMBERS])


def fit(train: DataFrame, label: str = "delta_value", smoothing: float = 5.0, seed: int = 42) -> PipelineModel:
    """Fits the encoders and the trees on rows of ``with_inputs``."""
    indexed, means = [f"{c}_index" for c in LEVELS], [f"{c}_mean" for c in LEVELS]
    # The encoder's columns still claim to be categories; sums are plain numbers.
    plain = ", ".join(f"{c} + 0D AS {c}_plain" for c in means)
    return Pipeline(stages=[
        StringIndexer(inputCols=[f"{c}_level" for c in LEVELS], outputCols=indexed, handleInvalid="keep"),
        TargetEncoder(inputCols=indexed, outputCols=means, labelCol=label, targetType="continuous",
                      smoothing=smoothing, handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}_plain" for c in means] + [f"{c}_number" for c in NUMBERS], outputCol="inputs"),
        GBTRegressor(featuresCol="inputs", labelCol=label, maxDepth=4, maxIter=30, stepSize=0.2, maxBins=64, seed=seed),
    ]).fit(train)
