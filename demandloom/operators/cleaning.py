"""Data cleaning steps, one function each. Unrelated columns always pass through unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    min_by,
    raise_error,
    when,
)

from demandloom.functions import values
from demandloom.functions.parsing import (
    DATE_FORMATS,
    detect_date_format,
    parse_date,
    parse_date_by_row_format,
    parse_number,
    null_if_missing,
    quoted,
)
from demandloom.operators.joins import fill_from_lookup, join_group_aggregates
from demandloom.operators.quantiles import QUARTILES, medians, quantiles, with_quantiles
from demandloom.sources.scratch import stage
from demandloom.sources.sizes import adds_no_rows
from demandloom.spec import DEFAULT_RULES, CleaningRules


def parse_time(
    rows: DataFrame,
    column: str,
    date_format: str | Sequence[str] = DEFAULT_RULES.date_layout,
    strict: bool = False,
) -> DataFrame:
    """Parse strings as timestamps. Invalid values become null, or fail the job if ``strict``."""
    parsed = parse_date(col(column), date_format)
    if strict:
        error = raise_error(concat(lit(f"Unreadable {column}: "), column))
        parsed = coalesce(parsed, when(null_if_missing(column).isNotNull(), error))
    return rows.withColumn(column, parsed)


def parse_time_with_inferred_format(
    rows: DataFrame,
    column: str,
    order_by: str,
    keys: Sequence[str] = (),
    layout_column: str | None = None,
    candidates: Sequence[str] = tuple(DATE_FORMATS),
) -> DataFrame:
    """Parse dates using the format of the first value, by ``order_by``, in each ``keys`` group.

    Using one format prevents ``13/02/2024`` and ``01/02/2024`` from being parsed as February and
    January. If the first value matches no format, the format is inferred per row and
    ``layout_column`` is set to ``mixed``.
    """
    rows = stage(rows)
    first_format = detect_date_format(min_by(column, order_by), candidates).alias(
        "_layout"
    )
    group_formats = (
        rows.filter(null_if_missing(column).isNotNull())
        .groupBy(*keys)
        .agg(first_format)
    )
    parsed = {column: parse_date_by_row_format(col(column), col("_layout"), candidates)}
    if layout_column:
        parsed[layout_column] = coalesce("_layout", lit("mixed"))
    return (
        join_group_aggregates(rows, group_formats, keys)
        .withColumns(parsed)
        .drop("_layout")
    )


@adds_no_rows
def coerce_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce columns of any type to double. Invalid and non-finite values become null."""
    dtypes = dict(rows.dtypes)
    numeric_columns = {
        name: (
            parse_number(name)
            if dtypes[name] == "string"
            else values.finite_or_null(name).cast("double")
        )
        for name in columns
    }
    return rows.withColumns(numeric_columns)


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared SQL types. Values that fail to cast become null."""
    string_columns = [
        name for name in types if dict(rows.dtypes).get(name, "string") == "string"
    ]
    casts = {
        name: null_if_missing(name).try_cast(types[name]) for name in string_columns
    }
    double_casts = {
        name: parse_number(name)
        for name in string_columns
        if types[name].lower() == "double"
    }
    return rows.withColumns(casts | double_casts) if casts else rows


@adds_no_rows
def drop_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return rows.filter(values.all_not_null(columns))


def deduplicate(
    rows: DataFrame, keep_lowest: str | None = None, count_column: str | None = None
) -> DataFrame:
    """Remove duplicate rows using null-safe equality.

    The id column ``keep_lowest`` is excluded from the comparison, and each group of duplicates
    keeps its lowest id. If given, ``count_column`` is added with the group size. Partial
    aggregation runs before the shuffle, so even a heavily duplicated row is shuffled once per task.
    """
    dedup_keys = [quoted(name) for name in rows.columns if name != keep_lowest]
    min_id_exprs = [F.min(keep_lowest).alias(keep_lowest)] if keep_lowest else []
    deduplicated = rows.groupBy(*dedup_keys).agg(
        count("*").alias("_copies"), *min_id_exprs
    )
    count_exprs = [col("_copies").alias(count_column)] if count_column else []
    return deduplicated.select(*map(quoted, rows.columns), *count_exprs)


@adds_no_rows
def fill_group_median(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    erase_unkeyed: bool = False,
) -> DataFrame:
    """Impute nulls and non-finite values with the exact group median, where one exists.

    Rows with a null key belong to no group. They keep their values unless ``erase_unkeyed`` is set,
    in which case the values become null.
    """
    rows = coerce_numeric(rows, columns)
    group_medians = stage(medians(rows, columns, keys))
    imputed = fill_from_lookup(rows, group_medians, keys)
    return (
        nullify_where_key_missing(imputed, columns, keys) if erase_unkeyed else imputed
    )


def nullify_where_key_missing(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Set ``columns`` to null in rows where any key is null."""
    has_all_keys = values.all_not_null(keys)
    return rows.withColumns({name: when(has_all_keys, col(name)) for name in columns})


def fill_from_ratio(
    rows: DataFrame,
    target: str,
    source: str,
    ratio: float = DEFAULT_RULES.capacity_ratio,
) -> DataFrame:
    """Fill nulls in ``target`` with ``source`` times ``ratio``."""
    return rows.withColumn(target, coalesce(target, col(source) * ratio))


def fill_from_prices(
    rows: DataFrame,
    target: str,
    quantity: str,
    service: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Fill nulls in ``target`` with ``quantity`` times the built-in price of the row's service."""
    estimated_cost = col(quantity) * values.built_in_price(col(service), rules)
    return rows.withColumn(target, coalesce(target, estimated_cost))


def replace_above(
    rows: DataFrame, column: str, limit: float, replacement: float
) -> DataFrame:
    """Replace values strictly greater than ``limit`` with ``replacement``."""
    return rows.withColumn(
        column, values.replace_above(col(column), limit, replacement)
    )


def clip(rows: DataFrame, column: str, lower: float, upper: float) -> DataFrame:
    """Clip a column to inclusive bounds, preserving nulls."""
    return rows.withColumn(column, values.clamp(col(column), lower, upper))


def compute_iqr_bounds(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    width: float = DEFAULT_RULES.fence_width,
) -> DataFrame:
    """Compute exact ``q1``, ``q3``, ``lower_fence`` and ``upper_fence`` per group and column."""
    quartiles = quantiles(rows, columns, QUARTILES, keys).toDF(*keys, *columns)
    q1 = get("quartiles", 0)
    q3 = get("quartiles", 1)
    lower, upper = values.iqr_bounds(q1, q3, width)
    return (
        quartiles.unpivot(list(keys), list(columns), "column_name", "quartiles")
        .withColumns({"q1": q1, "q3": q3, "lower_fence": lower, "upper_fence": upper})
        .drop("quartiles")
    )


def cap_outliers(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    width: float = DEFAULT_RULES.fence_width,
) -> DataFrame:
    """Clamp each column to its IQR bounds, computed per group or globally if ``keys`` is empty.

    No rows are dropped, and non-finite values become null. If the IQR is zero, all values are
    clamped to the shared quartile value.
    """
    rows = coerce_numeric(rows, columns)
    capped = clamp_to_iqr_bounds(
        with_quantiles(rows, columns, QUARTILES, keys), columns, width
    )
    return capped.drop(*[f"{name}_quantiles" for name in columns])


def clamp_to_iqr_bounds(
    rows: DataFrame, columns: Sequence[str], width: float
) -> DataFrame:
    """Clamp each column to the IQR bounds derived from the quartiles in ``<column>_quantiles``."""
    capped = {}
    for name in columns:
        q1 = get(f"{name}_quantiles", 0)
        q3 = get(f"{name}_quantiles", 1)
        capped[name] = values.clamp(col(name), *values.iqr_bounds(q1, q3, width))
    return rows.withColumns(capped)
