"""Select and tune a forecasting model for each series using rolling-origin backtests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    element_at,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    size,
    struct,
    transform,
    try_add,
    when,
    zeroifnull,
)

from demandloom.operators.daily import daily_demand
from demandloom.plans.forecasting.smoothing import (
    HORIZON_DAYS,
    SmoothingParams,
    collect_series_points,
    forecast_series,
    forecast_from_state,
    fit_smoothing_state,
)
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_history

BENCHMARK = "seasonal_naive"
MIN_TRAINING_DAYS = 14

# Candidate models and their parameters, simplest first. Ties go to the simpler candidate, and
# series too short to backtest fall back to the simplest.
CANDIDATES = (
    ("naive", SmoothingParams(1, 0, 0)),
    (BENCHMARK, SmoothingParams(0, 0, 1)),
    *[("level", SmoothingParams(gain, 0, 0, 0.5)) for gain in (0.05, 0.2)],
    *[
        ("level_weekday", SmoothingParams(gain, 0, 0.1, 0.5))
        for gain in (0.03, 0.1, 0.3)
    ],
    ("level_weekday", SmoothingParams(0.1, 0, 0.4, 0.5)),
    *[
        ("level_trend_weekday", SmoothingParams(gain, gain / 100, 0.1, 0.5))
        for gain in (0.05, 0.2)
    ],
)


def backtest_candidates(
    series_df: DataFrame,
    candidates: Sequence[tuple[str, SmoothingParams]] = CANDIDATES,
    n_origins: int = 4,
) -> DataFrame:
    """Compute ``backtest_mae`` per series and candidate over the last ``n_origins`` two-week folds.

    Each fold is forecast using only earlier days. Series, candidates and origins are expanded into
    independent rows, so the whole grid runs as one parallel job.
    """
    param_grid = [
        struct(
            lit(rank).alias("simplicity"),
            lit(name).alias("model"),
            params.as_column().alias("gains"),
        )
        for rank, (name, params) in enumerate(candidates)
    ]
    origin = date_sub("last_day", col("fold") * HORIZON_DAYS)
    folds_df = series_df.withColumn(
        "fold", explode(sequence(lit(1), lit(n_origins)))
    ).select(
        *KEYS,
        F.filter("points", lambda point: point[DAY] <= origin).alias("training"),
        F.filter(
            "points",
            lambda point: datediff(point[DAY], origin).between(1, HORIZON_DAYS),
        ).alias("tests"),
    )
    last_training_day = element_at("training", -1)[DAY]
    abs_errors = transform(
        "tests",
        lambda point: F.abs(
            point[DEMAND]
            - forecast_from_state(col("state"), col("trained_until"), point[DAY])
        ),
    )
    return (
        folds_df.filter((size("training") >= MIN_TRAINING_DAYS) & (size("tests") > 0))
        .select(
            "*", last_training_day.alias("trained_until"), inline(array(*param_grid))
        )
        .withColumn("state", fit_smoothing_state(col("training"), col("gains")))
        .withColumn("error", aggregate(abs_errors, lit(0.0), try_add))
        .groupBy(*KEYS, "simplicity", "model", "gains")
        .agg(
            count("*").cast("int").alias("n_origins"),
            (F.sum("error") / F.sum(size("tests"))).alias("backtest_mae"),
        )
    )


def refit_best_candidates(series_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Refit each series' lowest-MAE candidate on its full history and return the forecasts."""
    candidate = struct("model", "gains", "n_origins", "backtest_mae")
    benchmark_mae = F.max(when(col("model") == BENCHMARK, col("backtest_mae")))
    best_df = scores_df.groupBy(*KEYS).agg(
        min_by(candidate, struct(F.round("backtest_mae", 9), "simplicity")).alias(
            "winner"
        ),
        benchmark_mae.alias(f"{BENCHMARK}_mae"),
    )
    default_model, default_params = CANDIDATES[0]
    selected_df = series_df.join(best_df, list(KEYS), "left").select(
        *series_df.columns,
        coalesce("winner.model", lit(default_model)).alias("model"),
        *[
            coalesce(f"winner.gains.{name}", lit(float(value))).alias(name)
            for name, value in default_params._asdict().items()
        ],
        zeroifnull("winner.n_origins").alias("n_origins"),
        "winner.backtest_mae",
        f"{BENCHMARK}_mae",
    )
    return forecast_series(selected_df, struct(*SmoothingParams._fields)).drop(
        "error_limit"
    )


@scratch_scope()
def select_series_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each series' best model, its backtest error and its forecasts for the next two weeks.

    Writes the scores of all candidates to ``backtests`` and the result to ``forecasts``.
    """
    output = resolve_output_folder(spark, output, "select_series_models")
    series_df = stage(
        collect_series_points(daily_demand(read_history(spark, data_dir)))
    )
    scores_df = StoredTable(spark, f"{output}/backtests").replace(
        backtest_candidates(series_df)
    )
    return StoredTable(spark, f"{output}/forecasts").replace(
        refit_best_candidates(series_df, scores_df)
    )
