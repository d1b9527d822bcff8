"""Null-aware arithmetic and cleaning rules for individual values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    covar_pop,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    size,
    stddev_pop,
    try_divide,
    when,
)

from demandloom.spec import DEFAULT_RULES, CleaningRules

# Differences up to this size are treated as rounding error.
TOLERANCE = 1e-6


def finite_or_null(name: str) -> Column:
    """Return column ``name`` with NaN and infinite values replaced by null."""
    return expr(f"if(abs(double(`{name}`)) < double('inf'), `{name}`, NULL)")


def all_not_null(names: Iterable[str]) -> Column:
    """Check whether all the named columns are non-null."""
    return reduce(operator.and_, map(isnotnull, names), lit(True))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to inclusive bounds. Null values stay null, and null bounds are ignored.

    ``least`` and ``greatest`` skip nulls, so they would replace a null value with a bound.
    """
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def replace_above(value: Column, limit: float, replacement: float) -> Column:
    """Replace values strictly above ``limit`` with ``replacement``."""
    return when(value > limit, replacement).otherwise(value)


def repair_availability(value: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Replace availability above the ceiling, and clamp implausibly low values to the floor."""
    replaced = replace_above(
        value, rules.availability_ceiling, rules.availability_replacement
    )
    return clamp(replaced, rules.availability_floor, rules.availability_ceiling)


def is_implausible_availability(
    value: Column, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Check whether ``repair_availability`` would change the value."""
    return ~value.between(rules.availability_floor, rules.availability_ceiling)


def built_in_price(service: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Look up a service's unit price by exact name; null and unknown names get the default."""
    price_cases = [
        when(service == name, price) for name, price in rules.unit_prices.items()
    ]
    return coalesce(*price_cases, lit(rules.default_price))


def iqr_bounds(
    q1: Column, q3: Column, multiplier: float = DEFAULT_RULES.fence_width
) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds, ``multiplier`` IQRs beyond the quartiles."""
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


def moved(before: Column, after: Column) -> Column:
    """Check whether a value changed by more than ``TOLERANCE``, or to or from null. Never null."""
    return coalesce(
        F.abs(after - before) > TOLERANCE, before.isNull() != after.isNull()
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator exceeds ``TOLERANCE``."""
    return try_divide(numerator, when(denominator > TOLERANCE, denominator))


def sorted_quantile(values: Column, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted, null-free array, or null if empty."""
    position = (size(values) - 1) * probability
    lower = get(values, floor(position).cast("int"))
    upper = get(values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position % 1)


def pearson(x: Column, y: Column, min_pairs: int = 3) -> Column:
    """Build a Pearson correlation aggregate. ``x`` and ``y`` must be null on the same rows.

    The result is null for fewer than ``min_pairs`` pairs or a constant column. Constant columns are
    detected by min and max, because a variance merged from partial aggregates may not be exactly 0.
    """
    is_defined = (count(x) >= min_pairs) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
