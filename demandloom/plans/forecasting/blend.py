"""Learn weights for blending several estimates of the same positive quantity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log, zeroifnull

from demandloom.functions.values import safe_divide
from demandloom.sources.store import StoredTable

# Targets beyond this log distance from the base are unpredictable spikes, excluded from fitting.
_MAX_LOG_ERROR = 0.4
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class LogLinearBlend:
    """A weighted blend that adjusts a base estimate towards other predictors.

    The model is linear in the log ratios to the base, so one set of weights works for series of
    any scale. A missing predictor contributes no adjustment.
    """

    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, target_col: str, base_col: str, predictors: Sequence[str]
    ) -> LogLinearBlend:
        """Fit a ridge regression from sums of products in one pass. Empty input gives 0 weights."""
        columns = [*predictors, target_col]
        inliers = df.filter(F.abs(_log_ratio(target_col, base_col)) < _MAX_LOG_ERROR)
        log_ratios = inliers.select(
            *[zeroifnull(_log_ratio(name, base_col)).alias(name) for name in columns]
        )
        sums = log_ratios.selectExpr(
            *[f"nvl(sum({a} * {b}), 0)" for a in predictors for b in columns]
        ).first()
        products = np.reshape(sums, (len(predictors), len(columns)))
        weights = np.linalg.solve(
            products[:, :-1] + _RIDGE_PENALTY * np.eye(len(predictors)), products[:, -1]
        )
        return cls(dict(zip(predictors, weights.tolist())))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogLinearBlend:
        """Load the weights written by ``save``."""
        return cls(StoredTable(spark, path).read().first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a single-row table with one column per predictor."""
        columns = [lit(weight).alias(name) for name, weight in self.weights.items()]
        StoredTable(spark, path).replace(
            spark.range(1, numPartitions=1).select(*columns)
        )

    def estimate(self, base_col: str) -> Column:
        """Return the blended estimate, which is null only where ``base_col`` is null."""
        adjustments = [
            zeroifnull(_log_ratio(name, base_col)) * self.weights[name]
            for name in self.weights
        ]
        return col(base_col) * exp(sum(adjustments))


def _log_ratio(value_col: str, base_col: str) -> Column:
    return log(safe_divide(col(value_col), col(base_col)))
