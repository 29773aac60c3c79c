"""Logistic regression, fitted with MLlib and persisted as a table of coefficients."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit, struct

from tillhouse.plans.scratch import materialize

Features = Mapping[str, Column]

COEFFICIENTS = "coefficients"

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: an intercept and a weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Features, label_col: str
    ) -> LogisticModel:
        """Fit to a boolean label. If either class is absent, predict the smoothed base rate.

        Identical examples are aggregated into one weighted row, which does not change the fit.
        """
        feature_cols = [
            feature.cast("double").alias(name) for name, feature in features.items()
        ]
        weighted_examples = materialize(
            examples.groupBy(*feature_cols, label_col).count()
        )
        class_counts = dict(weighted_examples.groupBy(label_col).sum("count").take(2))
        if len(class_counts) < 2:
            return cls(
                math.log(
                    (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
                ),
                {},
            )
        training_df = weighted_examples.select(
            array_to_vector(array(*features)).alias("features"),
            col(label_col).cast("double").alias("label"),
            "count",
        )
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
            training_df
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def from_table(cls, coefficients: DataFrame) -> LogisticModel:
        weights = dict(coefficients.collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        coefficients = {_INTERCEPT: self.intercept, **self.weights}
        rows = array(
            *(struct(lit(name), lit(weight)) for name, weight in coefficients.items())
        )
        return spark.tvf.inline(rows).toDF("feature", "weight")

    def probability(self, features: Features) -> Column:
        """Return the predicted probability as a column expression, so scoring needs no MLlib."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
