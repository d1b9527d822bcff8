"""Parse CSV text stored in a column.

Spark's CSV reader takes one header per read and doesn't number records, so uploads that each
have their own header are split with regular expressions. All quantifiers are possessive, so
matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*+)'
_UNTERMINATED_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_MIDFIELD_CLOSING_QUOTE = rf'\A{_QUOTED_CONTENT}"[^,]'


def split_records(content: Column) -> Column:
    """Split a file into raw records, dropping the byte-order mark, line endings and empty lines."""
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a raw record into unquoted, untrimmed fields."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a raw record."""
    return regexp_count(concat(lit(","), record), lit(f",{_FIELD}"))


def ends_inside_quotes(record: Column) -> Column:
    """Check whether the record's last field has an unterminated quote."""
    return record.contains('"') & record.rlike(_UNTERMINATED_RECORD)


def closes_quote_midfield(line: Column) -> Column:
    """Check whether a line that starts inside quotes closes them before the end of the field."""
    return line.rlike(_MIDFIELD_CLOSING_QUOTE)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
