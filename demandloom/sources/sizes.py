"""Cache DataFrame size bounds so that operators can avoid repeated counts.

An ``Observation`` could count rows during the write, but in Spark 4.1 it leaves the session
unserializable, which causes newly fitted MLlib models to fail in that session.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import NamedTuple
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from demandloom.functions.parsing import quoted

_VALUE_BYTES = 8
_SMALL_FILE_BYTES = 16 * 2**20


class _SizeEstimate(NamedTuple):
    n_rows: int
    n_bytes: int | None = None


_known: WeakKeyDictionary[DataFrame, _SizeEstimate] = WeakKeyDictionary()
_small_tables: WeakSet[DataFrame] = WeakSet()


def compute_global_aggregates(df: DataFrame, *aggregates: str) -> Row:
    """Compute SQL aggregates over all rows, coalescing small stored tables to avoid a shuffle."""
    return (
        (df.coalesce(1) if df in _small_tables else df).selectExpr(*aggregates).first()
    )


def register_file_size(n_bytes: int, df: DataFrame) -> DataFrame:
    """Mark ``df`` as a small table if its total file size is within the limit, and return it."""
    if n_bytes <= _SMALL_FILE_BYTES:
        _small_tables.add(df)
    return df


def get_row_bound(df: DataFrame) -> int:
    """Return an upper bound on the row count: the cached bound if any, or else the exact count."""
    if df not in _known:
        _known[df] = _SizeEstimate(*compute_global_aggregates(df, "count(*)"))
    return _known[df].n_rows


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed in-memory size of ``df`` in bytes."""
    if df not in _known or _known[df].n_bytes is None:
        row_size_sql = " + ".join(
            _value_size_sql(quoted(field.name), field.dataType) for field in df.schema
        )
        _known[df] = _SizeEstimate(
            *compute_global_aggregates(
                df, "count(*)", f"coalesce(sum({row_size_sql}), 0)"
            )
        )
    return _known[df].n_bytes


def propagate_row_bound(
    source_df: DataFrame, derived_df: DataFrame, multiplier: int = 1
) -> DataFrame:
    """Record that ``derived_df`` has at most ``multiplier`` rows per source row, and return it."""
    if source_df in _known:
        _known.setdefault(
            derived_df, _SizeEstimate(_known[source_df].n_rows * multiplier)
        )
    return derived_df


def adds_no_rows(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator that never adds rows to propagate its first argument's row bound."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        return propagate_row_bound(df, operator(df, *args, **kwargs))

    return wrapper


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of one value in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        size_sql = f"octet_length({value_sql})"
    elif isinstance(data_type, StructType):
        size_sql = " + ".join(
            _value_size_sql(f"{value_sql}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
    elif (
        isinstance(data_type, ArrayType)
        and _value_size_sql("", data_type.elementType).isdigit()
    ):
        size_sql = f"array_size({value_sql}) * {_VALUE_BYTES}L"
    elif isinstance(data_type, (ArrayType, MapType)):
        size_sql = f"octet_length(string({value_sql}))"
    else:
        return str(_VALUE_BYTES)
    return f"{_VALUE_BYTES}L + coalesce({size_sql}, 0)"
