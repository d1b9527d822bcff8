"""Detect multivariate outliers: records whose four measures are plausible alone but not jointly."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from demandloom.functions.values import iqr_bounds, is_implausible_availability
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.joins import collect_as_literals, join_group_aggregates
from demandloom.operators.quantiles import medians, quantiles
from demandloom.operators.ranks import with_running_totals
from demandloom.schema import AVAILABILITY, CAPACITY, COST, DATE, DEMAND, KEYS, MEASURES
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_history

DERIVED_METRICS = ("unit_cost", "utilization", "downtime")

# A series with fewer complete records falls back to its service's baseline.
MIN_SERIES_RECORDS = 14

# Three independent normal deviations exceed this distance once in 10,000 records.
ANOMALY_DISTANCE_THRESHOLD = 4.59

# Smaller differences are rounding noise (downtime in percent, amounts in dollars or units).
_MIN_DOWNTIME = 0.05
_MIN_AMOUNT = 0.01
_MIN_VARIANCE = 1e-6
_N_REFITS = 2


@dataclass(frozen=True)
class BaselineDistribution:
    """The mean and covariance of the deviations of non-anomalous records."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, deviations_df: DataFrame) -> BaselineDistribution:
        """Fit the baseline, then refit without outliers so that they cannot mask each other."""
        baseline = cls._of(deviations_df)
        for _ in range(_N_REFITS):
            baseline = cls._of(
                deviations_df.filter(baseline.distance() <= ANOMALY_DISTANCE_THRESHOLD)
            )
        return baseline

    @classmethod
    def _of(cls, deviations_df: DataFrame) -> BaselineDistribution:
        moments = deviations_df.selectExpr(
            *[f"nvl(avg({name}), 0)" for name in DERIVED_METRICS],
            *[
                f"nvl(covar_pop({a}, {b}), 0)"
                for a in DERIVED_METRICS
                for b in DERIVED_METRICS
            ],
        ).first()
        mean, *covariance = np.reshape(moments, (-1, len(DERIVED_METRICS)))
        return cls(
            mean, np.array(covariance) + _MIN_VARIANCE * np.eye(len(DERIVED_METRICS))
        )

    def distance(self) -> Column:
        """Return a record's Mahalanobis distance from the baseline."""
        centered = [
            col(name) - mean for name, mean in zip(DERIVED_METRICS, self.mean.tolist())
        ]
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened = [
            sum(value * weight for value, weight in zip(centered, row))
            for row in whitening_matrix
        ]
        return sqrt(sum(value**2 for value in whitened))

    def reason(self) -> Column:
        """Return the direction and metric of the most extreme z-score, e.g. ``high_unit_cost``."""
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        candidates = []
        for name, mean, stddev in zip(DERIVED_METRICS, self.mean.tolist(), stddevs):
            label = when(col(name) > mean, f"high_{name}").otherwise(f"low_{name}")
            abs_z_score = F.abs(col(name) - mean) / stddev
            candidates.append(struct(abs_z_score.alias("size"), label.alias("label")))
        return greatest(*candidates)["label"]


def measure_deviations(history_df: DataFrame) -> DataFrame:
    """Compute log deviations of the derived metrics for records that pass all univariate checks.

    Unit cost, utilization and downtime are compared with the series medians, or with the service
    medians for a short series. Records with zero demand, capacity or cost bypass the IQR filter,
    and a day with neither demand nor cost is treated as normal. Downtime explained by overload is
    subtracted, using a regression slope fitted across all series.
    """
    amount_columns = (DEMAND, CAPACITY, COST)
    metrics_df = stage(
        drop_missing(history_df, [*KEYS, *MEASURES])
        .filter(
            (least(*amount_columns) >= 0)
            & ~is_implausible_availability(col(AVAILABILITY))
        )
        .select(
            "record_id",
            *KEYS,
            DATE,
            *MEASURES,
            (log(COST) - log(DEMAND)).alias("unit_cost"),
            (log(DEMAND) - log(CAPACITY)).alias("utilization"),
            log(100 + _MIN_DOWNTIME - col(AVAILABILITY)).alias("downtime"),
        )
    )
    long_series_df = (
        metrics_df.groupBy(*KEYS).count().filter(col("count") >= MIN_SERIES_RECORDS)
    )
    series_quantiles_df = quantiles(
        metrics_df, [*amount_columns, *DERIVED_METRICS], [0.25, 0.5, 0.75], KEYS
    )
    service_medians_df = medians(metrics_df, DERIVED_METRICS, ["service_type"])
    service_medians_df = service_medians_df.select(
        "service_type", struct(*DERIVED_METRICS).alias("of_service")
    )
    joined_df = join_group_aggregates(
        metrics_df, series_quantiles_df.join(long_series_df, list(KEYS)), KEYS
    )
    joined_df = join_group_aggregates(joined_df, service_medians_df, ["service_type"])
    for name in amount_columns:
        quartiles = col(f"{name}_quantiles")
        is_inlier = col(name).between(*iqr_bounds(quartiles[0], quartiles[2]))
        joined_df = joined_df.filter(
            is_inlier | quartiles.isNull() | (least(*amount_columns) == 0)
        )

    def get_baseline(metric: str) -> Column:
        return coalesce(col(f"{metric}_quantiles")[1], f"of_service.{metric}", lit(0.0))

    def compute_log_deviation(numerator: str, denominator: str, metric: str) -> Column:
        expected = col(denominator) * exp(get_baseline(metric))
        return log(col(numerator) + _MIN_AMOUNT) - log(expected + _MIN_AMOUNT)

    has_demand = (col(DEMAND) > 0).cast("int")
    deviation_exprs = {
        "unit_cost": compute_log_deviation(COST, DEMAND, "unit_cost"),
        "utilization": compute_log_deviation(DEMAND, CAPACITY, "utilization")
        * has_demand,
        "downtime": col("downtime") - get_baseline("downtime"),
        "overload": sqrt(greatest("utilization", lit(0.0))),
    }
    deviations_df = stage(
        joined_df.withColumns(deviation_exprs).select(*metrics_df.columns, "overload")
    )
    slope = zeroifnull(regr_slope("downtime", "overload")).alias("slope")
    explained_downtime = collect_as_literals(deviations_df.agg(slope))["slope"] * col(
        "overload"
    )
    return deviations_df.withColumn(
        "downtime", col("downtime") - explained_downtime
    ).drop("overload")


def rank_anomalies(history_df: DataFrame) -> DataFrame:
    """Return all anomalous records with a ``reason``, ranked by descending ``score``."""
    deviations_df = measure_deviations(history_df)
    baseline = BaselineDistribution.fit(deviations_df)
    scored_df = deviations_df.withColumns(
        {"score": baseline.distance(), "reason": baseline.reason()}
    )
    anomalies_df = scored_df.filter(col("score") > ANOMALY_DISTANCE_THRESHOLD).drop(
        *DERIVED_METRICS
    )
    rank_input_df = stage(
        anomalies_df.withColumns({"one": lit(1), "falling": -F.round("score", 9)})
    )
    ranked_df = with_running_totals(
        rank_input_df, ["one"], ["falling", "record_id"], ["one"]
    )
    return ranked_df.select(
        col("one_running").alias("unusual_rank"), *anomalies_df.columns
    )


def score_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the multivariate outliers in the history."""
    return rank_anomalies(read_history(spark, data_dir))
