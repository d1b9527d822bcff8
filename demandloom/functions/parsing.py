"""Parse raw text into dates and numbers. Invalid values become null."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    from_json,
    get,
    regexp_replace,
    struct,
    substring,
    to_json,
    unix_micros,
    when,
    year,
)

from demandloom.functions.times import from_epoch_micros

# Missing-value markers used by CSV exports and spreadsheets, matched exactly.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Supported date formats in priority order. Each has a regex for the whole string and, where
# needed, a replacement that reorders the fields to year-month-day.
DATE_FORMATS = {
    "ymd_dash": (r"\A\d{4}-\d\d?-\d\d?\z", None),
    "ymd_slash": (r"\A(\d{4})/(\d\d?)/(\d\d?)\z", "$1-$2-$3"),
    "mdy_slash": (r"\A(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$1-$2"),
    "dmy_slash": (r"\A(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$2-$1"),
    "ymd_time": (r"\A\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d\z", None),
}

# An ISO 8601 date with an optional time. Timestamps with an explicit offset are converted to UTC.
ISO_FORMAT = "iso"
_ISO_DATE = r"\d{4}-\d\d?-\d\d?"
_ISO_TIME = r"[T ]\d\d?:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d:?\d\d)"

# Year range of nanosecond timestamps; dates outside it are placeholders such as 9999-12-31.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# A plain cast would also accept "1d", "1f" and "0x1p3".
_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER = r"\A\s*+[+-]?+\d++\s*+\z"

_MISSING_TOKENS_SQL = f"array{MISSING_TOKENS!r}"
_MAX_TOKEN_LENGTH = max(map(len, MISSING_TOKENS))


def quoted(name: str) -> str:
    """Escape a column name that came from a file header and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_if_missing(*path: str) -> Column:
    """Cast a column or struct field to string, replacing missing-value tokens with null."""
    text = f"string({'.'.join(map(quoted, path))})"
    is_missing = f"octet_length({text}) <= {_MAX_TOKEN_LENGTH} AND array_contains({_MISSING_TOKENS_SQL}, {text})"
    return expr(f"if({is_missing}, NULL, {text})")


def parse_number(name: str) -> Column:
    """Parse a string column as a finite decimal number, ignoring surrounding whitespace."""
    text = quoted(name)
    # Fast path, as the regex dominates the cost. A cast alone is correct for text that is unpadded,
    # ends in a digit and isn't hexadecimal, which covers nearly all values.
    is_plain = f"""{text} >= '+' AND contains('0123456789', substring({text}, -1))
        AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"""
    number = (
        f"if({is_plain} OR {text} RLIKE r'{_NUMBER}', try_cast({text} AS DOUBLE), NULL)"
    )
    # x - x = 0 holds only for finite x. Repeating the expression also makes codegen emit it as a
    # separate method; inlining eight of them exceeds the JVM's size limit for compiling a method.
    return expr(f"if({number} - {number} = 0, {number}, NULL)")


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is a 64-bit integer with no decimal point or exponent."""
    return text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()


def parse_date(text: Column, date_format: str | Sequence[str] = "ymd_dash") -> Column:
    """Parse ``text`` as a timestamp using the given format, or the first of several that matches.

    A format is a key of ``DATE_FORMATS``, ``ISO_FORMAT``, or a Spark datetime pattern with a year,
    such as ``MM-dd-yyyy``. The input is not trimmed.
    """
    if not isinstance(date_format, str):
        return _lazy_coalesce([parse_date(text, fmt) for fmt in date_format])
    if date_format in DATE_FORMATS:
        pattern, replacement = DATE_FORMATS[date_format]
        ymd_text = regexp_replace(text, pattern, replacement) if replacement else text
        in_range = substring(ymd_text, 1, 4).between(str(FIRST_YEAR), str(LAST_YEAR))
        return when(text.rlike(pattern) & in_range, ymd_text.try_cast("timestamp_ntz"))
    if date_format == ISO_FORMAT:
        parsed = _parse_iso(text)
    elif "yy" in date_format:
        # Unlike try_to_timestamp, this never converts through the session time zone.
        json_text = to_json(struct(text.alias("time")))
        parsed = from_json(
            json_text, "time timestamp_ntz", {"timestampNTZFormat": date_format}
        )["time"]
    else:
        supported = [*DATE_FORMATS, ISO_FORMAT]
        raise ValueError(
            f"Unknown date layout {date_format!r}; give a pattern or one of {supported}"
        )
    return get(
        F.filter(array(parsed), lambda ts: year(ts).between(FIRST_YEAR, LAST_YEAR)), 0
    )


def detect_date_format(text: Column, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """Return the first format in which ``text`` parses as a valid date."""
    return coalesce(*[when(parse_date(text, fmt).isNotNull(), fmt) for fmt in formats])


def parse_date_by_row_format(
    text: Column, row_format: Column, formats: Iterable[str] = DATE_FORMATS
) -> Column:
    """Parse ``text`` using each row's format, trying all formats where ``row_format`` is null."""
    return _lazy_coalesce(
        [
            when(row_format.isNull() | (row_format == fmt), parse_date(text, fmt))
            for fmt in formats
        ]
    )


def _parse_iso(text: Column) -> Column:
    utc_timestamp = from_epoch_micros(unix_micros(text.try_cast("timestamp")))
    return when(
        text.rlike(rf"\A{_ISO_DATE}{_ISO_TIME}{_ISO_OFFSET}\z"), utc_timestamp
    ).when(
        text.rlike(rf"\A{_ISO_DATE}(?:{_ISO_TIME})?\z"), text.try_cast("timestamp_ntz")
    )


def _lazy_coalesce(candidates: list[Column]) -> Column:
    """Return the first non-null candidate, short-circuiting because failed parses are very slow.

    Unlike a plain coalesce, this isn't fused with later expressions into a generated method that
    is too large to compile.
    """
    return get(array_compact(array(coalesce(*candidates))), 0)
