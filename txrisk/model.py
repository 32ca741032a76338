"""Fraud model types for registration and serving: linear weights or a fitted MLlib pipeline."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.schemas import FEATURES

# Trees can predict exactly 0 or 1. Clamp odds between this and its inverse to keep margins finite.
_MIN_ODDS = 1e-18


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression over the unscaled features, with weights in `FEATURES` order."""

    intercept: float
    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.weights) != len(FEATURES):
            raise ValueError(
                f"a model needs {len(FEATURES)} weights, got {len(self.weights)}"
            )
        if not all(math.isfinite(term) for term in (self.intercept, *self.weights)):
            raise ValueError("a model's intercept and weights must be finite")

    def margin(self) -> Column:
        """Return the log-odds of fraud. A positive margin predicts fraud.

        The expression is plain arithmetic on the feature columns, so scoring compiles into the
        upstream scan and works for both batch and streaming DataFrames.
        """
        terms = [
            f"{float(weight)!r}D * {name}"
            for weight, name in zip(self.weights, FEATURES)
        ]
        return F.expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))

    def with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.margin())


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib pipeline that takes the feature columns and ends in a classifier."""

    stages: PipelineModel

    def with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the log-odds of fraud as `output_col`. The value is meaningless for unscorable rows.

        The pipeline reads only the features, with missing values imputed as 0, so no row can fail it.
        """
        inputs = [
            F.when(is_finite(f), F.col(f)).otherwise(0).alias(f) for f in FEATURES
        ]
        predictions = self.stages.transform(
            df.select(F.struct("*").alias("_row"), *inputs)
        )
        probabilities = vector_to_array(
            F.col(self.stages.stages[-1].getProbabilityCol())
        )
        p_genuine, p_fraud = (
            F.greatest(F.col("_both")[i], F.lit(_MIN_ODDS)) for i in (0, 1)
        )
        # Use explode as an optimiser barrier, so the classifier runs once even if the margin is reused.
        exploded = predictions.select(
            "_row", F.explode(F.array(probabilities)).alias("_both")
        )
        return exploded.select("_row.*", F.log(p_fraud / p_genuine).alias(output_col))


Model = LinearModel | MLlibModel
