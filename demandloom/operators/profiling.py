"""Data profiling: table shape, null counts and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, get, lit

from demandloom.functions.parsing import quoted
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.quantiles import approx_quantiles, quantiles


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    n_columns = lit(len(df.columns)).cast("long")
    return df.agg(count("*").alias("n_rows"), n_columns.alias("n_columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """Count nulls in a single pass, returning one row per ``column_name`` with its ``n_null``."""
    names = [quoted(name) for name in df.columns]
    counts_df = df.selectExpr(
        *[f"count(*) - count({name}) AS {name}" for name in names]
    )
    return counts_df.unpivot([], names, "column_name", "n_null")


def describe(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    percents: Sequence[int] = (25, 50, 75),
    exact: bool = True,
) -> DataFrame:
    """Return counts, mean, std, min, max and percentiles per group and ``column_name``.

    ``std`` is the sample standard deviation, and percentiles are named like ``p05`` and ``p50``.
    With ``exact=False``, percentiles are approximated in the same pass as the other statistics.
    """
    df = drop_missing(df, keys)
    id_columns = list(keys)
    value_columns = list(columns)
    probabilities = [percent / 100 for percent in percents]
    summaries = [_summary_stats(name) for name in columns]
    if not exact:
        summaries = [
            summary.withField("percentiles", approx_quantiles(name, probabilities))
            for name, summary in zip(columns, summaries)
        ]
    wide_df = df.groupBy(*keys).agg(*summaries).toDF(*keys, *columns)
    stats_df = wide_df.unpivot(id_columns, value_columns, "column_name", "of").select(
        *keys, "column_name", "of.*"
    )
    if exact:
        quantiles_df = quantiles(df, columns, probabilities, keys).toDF(*keys, *columns)
        quantiles_df = quantiles_df.unpivot(
            id_columns, value_columns, "column_name", "percentiles"
        )
        stats_df = stats_df.join(quantiles_df, [*keys, "column_name"], "left")
    percentiles = [
        get("percentiles", i).alias(f"p{percent:02d}")
        for i, percent in enumerate(percents)
    ]
    leading_columns = [*keys, "column_name", "n", "n_null", "mean", "std"]
    return stats_df.select(*leading_columns, "min", *percentiles, "max")


def _summary_stats(name: str) -> Column:
    column = quoted(name)
    # Merging partial variances can give a constant column a nonzero variance due to rounding.
    return expr(f"""named_struct(
        'n', count({column}),
        'n_null', count(*) - count({column}),
        'mean', double(avg({column})),
        'std', stddev_samp({column}) * int(min({column}) < max({column})),
        'min', double(min({column})),
        'max', double(max({column}))
    )""")
