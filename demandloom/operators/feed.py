"""Parse the eleven text fields of the raw feed. All functions support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, to_date, when

from demandloom.functions.parsing import null_if_missing
from demandloom.operators.cleaning import coerce_numeric, drop_missing, parse_time
from demandloom.schema import COST, COVARIATES, DATE, DAY, FIELDS, KEYS, NUMERIC_COLUMNS
from demandloom.spec import DEFAULT_RULES

# In these fields, unparseable text differs from a missing value: it distinguishes rows during
# deduplication, and a cost that is present but unparseable is not imputed from demand.
TEXT_SENSITIVE = (COST, *COVARIATES)
JUNK_COLUMNS = tuple(f"{name}_junk" for name in TEXT_SENSITIVE)

RAW = "_raw"


def parse_fields(
    df: DataFrame, date_format: str | Sequence[str] = DEFAULT_RULES.date_layout
) -> DataFrame:
    """Parse the eleven fields, preserving their original values in the struct column ``RAW``.

    Missing-value tokens and unparseable text both become null. If the numeric columns are already
    typed, the input has been parsed before, so its keys are left unchanged.
    """
    dtypes = dict(df.dtypes)
    parsed_df = df.withColumn(RAW, struct(*FIELDS))
    if any(dtypes[name] == "string" for name in NUMERIC_COLUMNS):
        parsed_df = parsed_df.withColumns({key: null_if_missing(key) for key in KEYS})
    if dtypes[DATE] == "string":
        parsed_df = parse_time(parsed_df, DATE, date_format)
    return coerce_numeric(parsed_df, NUMERIC_COLUMNS)


def junk(name: str) -> Column:
    """Return a field's raw text if present but unparseable, else null. Needs ``parse_fields``."""
    return when(isnull(name), null_if_missing(RAW, name))


def parse_fields_for_dedup(
    df: DataFrame, date_format: str | Sequence[str] = DEFAULT_RULES.date_layout
) -> DataFrame:
    """Apply ``parse_fields`` and add ``JUNK_COLUMNS``, which with the fields form the dedup key."""
    unparsed_columns = {
        column: junk(name) for column, name in zip(JUNK_COLUMNS, TEXT_SENSITIVE)
    }
    return parse_fields(df, date_format).withColumns(unparsed_columns)


def series_lines(df: DataFrame) -> DataFrame:
    """Return parsed rows that have both keys and a valid date, adding the date as ``usage_day``."""
    return drop_missing(parse_fields(df), [*KEYS, DATE]).withColumn(DAY, to_date(DATE))
