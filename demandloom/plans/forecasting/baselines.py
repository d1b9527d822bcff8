"""Baselines for one-step-ahead demand forecasts: naive lags and a linear regression."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from demandloom.operators.cleaning import drop_missing
from demandloom.plans.preparation.cleaning import clean
from demandloom.plans.preparation.featurize import featurize
from demandloom.schema import COVARIATES, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, stage
from demandloom.sources.store import StoredModel
from demandloom.sources.tables import read_feed

BASELINE_METHODS = ("lag_1", "lag_7", "prior_mean_7")

# Monday is the reference category. The rolling mean is excluded because it leaks the target.
_WEEKDAY_DUMMIES = {f"day_of_week_{weekday}": weekday for weekday in range(1, 7)}
FEATURE_COLUMNS = ("lag_1", "lag_7", *COVARIATES, *_WEEKDAY_DUMMIES)


def score_baselines(features: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and WAPE on complete test rows per series and baseline ``method``."""
    abs_error = F.abs(col(DEMAND) - col("predicted"))
    return (
        features.filter("split = 'test' AND is_complete")
        .unpivot([*KEYS, DEMAND], list(BASELINE_METHODS), "method", "predicted")
        .groupBy(*KEYS, "method")
        .agg(
            count("*").alias("n_rows"),
            avg(abs_error).alias("mae"),
            sqrt(avg(abs_error * abs_error)).alias("rmse"),
            try_divide(F.sum(abs_error), F.sum(F.abs(DEMAND))).alias("wape"),
        )
    )


def assemble_linear_features(features: DataFrame) -> DataFrame:
    """Assemble ``FEATURE_COLUMNS`` into ``features`` for complete rows with all covariates."""
    weekday_dummies = {
        name: (col("day_of_week") == weekday).cast("double")
        for name, weekday in _WEEKDAY_DUMMIES.items()
    }
    valid_df = drop_missing(features.filter("is_complete"), COVARIATES).withColumns(
        weekday_dummies
    )
    return VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(valid_df)


def fit_linear_model(assembled_df: DataFrame) -> LinearRegressionModel | None:
    """Fit ordinary least squares in one pass, or return None if there are no training rows."""
    train_df = assembled_df.filter("split = 'train'")
    if train_df.isEmpty():
        return None
    # Only collinear features need iterations, and those run on the small normal equations.
    regression = LinearRegression(
        labelCol=DEMAND, solver="normal", maxIter=1000, tol=1e-15
    )
    model = regression.fit(train_df)
    if not model.summary.totalIterations:
        return model
    # The iterative solver may not converge; a tiny ridge penalty allows a direct solution.
    ridge_model = regression.setRegParam(1e-9).fit(train_df)
    return min(
        model, ridge_model, key=lambda candidate: candidate.summary.rootMeanSquaredError
    )


def describe_linear_model(
    model: LinearRegressionModel | None, assembled_df: DataFrame
) -> DataFrame:
    """Return one row per term with its coefficient and the train/test row counts and RMSE."""
    coefficients = (
        [model.intercept, *model.coefficients.toArray().tolist()] if model else []
    )
    predictions = (
        model.transform(assembled_df)
        if model
        else assembled_df.withColumn("prediction", lit(None))
    )
    split_filters = {split: col("split") == split for split in ("train", "test")}
    squared_error = (col(DEMAND) - col("prediction")) ** 2
    metrics = predictions.agg(
        *[
            count_if(in_split).alias(f"n_{split}")
            for split, in_split in split_filters.items()
        ],
        *[
            sqrt(avg(when(in_split, squared_error))).alias(f"{split}_rmse")
            for split, in_split in split_filters.items()
        ],
    )
    exploded_coefficients = posexplode(lit(coefficients).cast("array<double>")).alias(
        "place", "coefficient"
    )
    term = get(lit(["intercept", *FEATURE_COLUMNS]), "place").alias("term")
    return metrics.select("*", exploded_coefficients).select(
        term, "coefficient", *metrics.columns
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two lag baselines and the prior 7-row mean on the feed's test set."""
    return score_baselines(
        featurize(clean(read_feed(spark, data_dir)), prior_means=(7,))
    )


def fit_linear_demand_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress demand on lags, covariates and weekday across all series, and save the ``model``."""
    required_columns = [
        DEMAND,
        "lag_1",
        "lag_7",
        *COVARIATES,
        "day_of_week",
        "is_complete",
        "split",
    ]
    assembled_df = assemble_linear_features(
        stage(featurize(clean(read_feed(spark, data_dir))).select(*required_columns))
    )
    model = fit_linear_model(assembled_df)
    if model:
        output = resolve_output_folder(spark, output, "fit_linear_demand_model")
        StoredModel(spark, f"{output}/model").save(model)
    return describe_linear_model(model, assembled_df)
