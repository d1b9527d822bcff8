"""Predict the day-ahead probability that a series' demand exceeds its capacity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    isnotnull,
    isnull,
    last,
    lit,
    log,
    nullifzero,
    sqrt,
    when,
    zeroifnull,
)

from demandloom.functions.values import clamp, safe_divide
from demandloom.operators.daily import (
    daily_window,
    day_range_window,
    latest_day,
    get_latest_per_day,
    repartition_for_windows,
)
from demandloom.plans.forecasting.seasonal import (
    LEVEL_DAYS,
    moving_median,
    with_weekday_factor,
)
from demandloom.schema import CAPACITY, DAY, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, stage
from demandloom.sources.store import StoredModel
from demandloom.sources.tables import read_history

TEST_DAYS = 28

# Clamping limits for log(demand / capacity). Nearly all risk lies within the narrow limit; the
# wide limit preserves the ranking of low-risk days.
_NEAR, _FAR = 0.2, 0.6
_N_FEATURES = 8


def build_risk_features(daily_df: DataFrame, last_training_day: date) -> DataFrame:
    """Build each day's ``is_short`` label and its ``signals`` features as of the previous day.

    The features compare the recent level and the last demand, rescaled to the target weekday, with
    previously observed capacity. Intermittent series use their non-zero demand. Weekday factors are
    fitted on the training period only.
    """
    daily_df = repartition_for_windows(daily_df)
    training_demand = when(col(DAY) <= last_training_day, col(DEMAND))
    preceding_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    recent_window = daily_window().rowsBetween(-LEVEL_DAYS, -1)
    lagged_df = (
        with_weekday_factor(
            daily_df.withColumn("training_demand", training_demand), "training_demand"
        )
        .withColumn("adjusted", col(DEMAND) / col("factor"))
        .withColumn("is_short", col(DEMAND) > col(CAPACITY))
        .withColumns(
            {
                "level": moving_median("adjusted", recent_window),
                "busy_demand": moving_median(nullifzero(DEMAND), recent_window),
                "last_demand": last("adjusted", ignorenulls=True).over(
                    preceding_window
                ),
                "last_capacity": last(CAPACITY, ignorenulls=True).over(
                    preceding_window
                ),
                "usual_capacity": moving_median(
                    CAPACITY, daily_window().rowsBetween(-3, -1)
                ),
                "short_share": avg(col("is_short").cast("int")).over(
                    day_range_window(-28, -1)
                ),
            }
        )
    )
    level, last_demand = (
        col(name) * col("factor") for name in ("level", "last_demand")
    )
    features = array(
        _log_utilization(level, "usual_capacity"),
        _log_utilization(level, "last_capacity"),
        _log_utilization(last_demand, "usual_capacity"),
        _log_utilization(last_demand, "last_capacity"),
        _log_utilization(
            coalesce(nullifzero(level), "busy_demand"), "usual_capacity", _FAR
        ),
        _log_utilization(when(level == 0, col("busy_demand")), "usual_capacity", _FAR),
        sqrt(zeroifnull("short_share")),
        isnull("short_share").cast("double"),
    )
    return lagged_df.select(*KEYS, DAY, "is_short", features.alias("signals"))


def fit_risk_model(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on labelled rows.

    One all-zero example per class is added as a prior. This keeps the model well defined and avoids
    probabilities of 0 or 1 when the training set is small or contains a single class.
    """
    prior_df = features_df.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("is_short"), lit([0.0] * _N_FEATURES).alias("signals")
    )
    train_df = (
        features_df.select(*prior_df.columns)
        .union(prior_df)
        .select(
            col("is_short").cast("double").alias("label"),
            array_to_vector(col("signals")).alias("features"),
        )
    )
    return LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(train_df)


def score_risk(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Replace ``signals`` with the predicted shortfall probability, ``risk``."""
    scored_df = model.transform(
        features_df.withColumn("features", array_to_vector(col("signals")))
    )
    risk = vector_to_array(col("probability"))[1]
    return scored_df.select(*KEYS, DAY, "is_short", risk.alias("risk"))


def predict_shortfall_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ``model`` with the history's last four weeks held out, then score them."""
    history_df = read_history(spark, data_dir)
    last_training_day = latest_day(history_df) - timedelta(days=TEST_DAYS)
    features_df = build_risk_features(
        get_latest_per_day(history_df, [DEMAND, CAPACITY]), last_training_day
    )
    features_df = stage(features_df.filter(isnotnull("is_short")))
    model = fit_risk_model(features_df.filter(col(DAY) <= last_training_day))
    output = resolve_output_folder(spark, output, "predict_shortfall_risk")
    StoredModel(spark, f"{output}/model").save(model)
    return score_risk(model, features_df.filter(col(DAY) > last_training_day))


def _log_utilization(demand: Column, capacity_col: str, limit: float = _NEAR) -> Column:
    """Return the clamped log(demand / capacity), or ``-limit`` (low risk) where it is undefined."""
    log_ratio = log(safe_divide(demand, col(capacity_col)))
    return coalesce(clamp(log_ratio, -limit, limit), lit(-limit))
