"""Read and write CSV folders with options that preserve every value on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    raise_error,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from demandloom.functions.csv_text import (
    closes_quote_midfield,
    count_fields,
    ends_inside_quotes,
)
from demandloom.functions.parsing import null_if_missing
from demandloom.operators.joins import join_group_aggregates
from demandloom.operators.ranks import with_running_totals
from demandloom.schema import DATE, FEED_SCHEMA, FIELDS
from demandloom.sources.scratch import stage
from demandloom.sources.store import StoredTable

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Output files may contain quoted line breaks, so each is read unsplit by a single task.
_MAX_RECORDS_PER_FILE = 1_000_000

_CORRUPT_RECORD_COLUMN = "_ragged_record"
_SPLIT_KEYS = ("_file", "_start")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with a header to a new folder. File name order preserves any sort order."""
    df.write.options(
        **_DIALECT,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
    ).csv(folder)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files whose headers all match ``schema``.

    Missing-value tokens in string columns become null. A record with the wrong number of fields or
    an unparsable value fails the read, unless ``options`` includes ``mode="PERMISSIVE"``.
    """
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    return _scan_csv(spark, paths, schema, options).withColumns(
        {name: null_if_missing(name) for name in string_columns}
    )


def read_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a raw export, whose files share one header, as feed lines.

    The eleven required columns may appear in any order and are read verbatim. Extra columns are
    kept as strings. If there is no ``line_id`` column, lines are numbered in file order. A short
    record is padded with nulls, but one with too many fields fails the job, as its values may have
    shifted.

    A quick first pass finds the files with quoted line breaks. Each of those is read by a single
    task; all other files are split across tasks.

    Raises:
        ValueError: If a required column is missing, or a file has an unclosed quote.
    """
    header = spark.read.options(**_DIALECT).csv(folder).columns
    if missing_columns := [name for name in FIELDS if name not in header]:
        raise ValueError(f"The files in {folder} lack the columns {missing_columns}")
    feed_fields = {field.name: field for field in FEED_SCHEMA}
    fields = [
        feed_fields.get(name, StructField(name, StringType()))
        for name in [*header, _CORRUPT_RECORD_COLUMN]
    ]
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    multiline_files = _find_multiline_files(spark, folder)

    def scan_files(multiline: bool) -> DataFrame:
        records_df = _scan_csv(
            spark, folder, StructType(fields), options | {"multiLine": multiline}
        )
        records_df = records_df.filter(
            col("_metadata.file_path").isin(multiline_files) == multiline
        )
        return records_df if "line_id" in header else _with_split_counts(records_df)

    field_count_error = raise_error(
        concat(lit("A record has too many fields: "), _CORRUPT_RECORD_COLUMN)
    )
    # Attach the check to a column that every job reads, so column pruning can't remove it.
    # Prefer a column that isn't parsed.
    check_column = "line_id" if "line_id" in header else DATE
    checked_value = when(
        count_fields(col(_CORRUPT_RECORD_COLUMN)) > len(header), field_count_error
    ).otherwise(col(check_column))
    extra_columns = {
        name: null_if_missing(name) for name in header if name not in feed_fields
    }
    lines_df = (
        scan_files(False).union(scan_files(True))
        if multiline_files
        else scan_files(False)
    )
    lines_df = lines_df.withColumns(
        {check_column: checked_value, **extra_columns}
    ).drop(_CORRUPT_RECORD_COLUMN)
    if "line_id" in header:
        return _require_non_null(lines_df, ["line_id"], folder)
    return _assign_row_numbers(lines_df, "line_id")


def first_lines(
    spark: SparkSession, folder: str, n: int = 5
) -> list[dict[str, str | None]]:
    """Return the first ``n`` raw records in a folder, reading only as many files as needed."""
    lines: list[Row] = []
    records_df = spark.read.options(**_DIALECT, multiLine=True).csv(folder)
    for name in sorted(path.rsplit("/", 1)[-1] for path in records_df.inputFiles()):
        lines += records_df.filter(col("_metadata.file_name") == name).take(
            n - len(lines)
        )
        if len(lines) == n:
            break
    return [line.asDict() for line in lines]


def with_file_position(scan_df: DataFrame, output_column: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordering the files by name.

    Each task numbers the rows of its own splits, so only one count per split needs to be sorted.
    """
    return _assign_row_numbers(_with_split_counts(scan_df), output_column)


def fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Return a digest of the paths, sizes and modification times of a folder's files."""
    files_df = spark.read.format("binaryFile").load(folder)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(files_df.agg(digest).first()[0])


class CsvTable(StoredTable):
    """A stored table backed by CSV files, for consumers outside Spark.

    It is read with the schema that it was saved with. Reading fails on a value that doesn't match
    that schema, and on a null in any of the ``required`` columns.
    """

    def __init__(
        self, spark: SparkSession, path: str, required: Sequence[str] = (DATE,)
    ) -> None:
        super().__init__(spark, path)
        self._required = required

    def _save(self, df: DataFrame, folder: str) -> None:
        write_csv(df, folder)

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        df = read_csv(self.spark, folders, schema, lineSep="\n")
        return _require_non_null(df, self._required, self.path)


def _with_split_counts(scan_df: DataFrame) -> DataFrame:
    split_columns = col("_metadata.file_path"), col("_metadata.file_block_start")
    return scan_df.withColumns(
        {
            **dict(zip(_SPLIT_KEYS, split_columns)),
            "_count": monotonically_increasing_id(),
        }
    )


def _assign_row_numbers(df: DataFrame, output_column: str) -> DataFrame:
    df = stage(df)
    splits_df = df.groupBy(*_SPLIT_KEYS).agg(
        F.min("_count").alias("first"), count("*").alias("n")
    )
    # All splits share a URI scheme, so grouping by it gives one global running total.
    splits_df = splits_df.withColumn("scheme", substring_index("_file", ":", 1))
    offsets_df = with_running_totals(splits_df, ["scheme"], _SPLIT_KEYS, ["n"]).select(
        *_SPLIT_KEYS, (col("n_running") - col("n") - col("first") + 1).alias("_shift")
    )
    return (
        join_group_aggregates(df, offsets_df, _SPLIT_KEYS)
        .withColumn(output_column, col("_count") + col("_shift"))
        .drop(*_SPLIT_KEYS, "_count", "_shift")
    )


def _find_multiline_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the files with multiline records, after validating that their quotes are closed.

    An unmatched quote would otherwise merge all lines up to the next quote or EOF into one field.
    """
    text_df = spark.read.text(folder)
    path = col("_metadata.file_path")
    open_quote_df = text_df.filter(ends_inside_quotes(col("value")))
    files = [name for (name,) in open_quote_df.select(path).distinct().collect()]
    if files and (
        malformed_files := _find_badly_quoted_files(
            text_df.filter(path.isin(files))
        ).take(10)
    ):
        raise ValueError(
            f"A quote is left open in {sorted(name for (name,) in malformed_files)}"
        )
    return files


def _find_badly_quoted_files(text_df: DataFrame) -> DataFrame:
    """Return the files in which a multiline quote is never closed or is closed mid-field.

    Tracks the quote state through each file: a line either sets, toggles or preserves it.
    """
    line = col("value")
    file_window = Window.partitionBy("_file").orderBy("_start", "_count")
    opens_quote = ends_inside_quotes(line)
    stays_open = ends_inside_quotes(concat(lit('"'), line))
    n_flips = count_if(opens_quote & ~stays_open).over(file_window)
    last_set_state = last(
        when(opens_quote == stays_open, opens_quote.cast("int") + col("n_flips")), True
    )
    is_open = (zeroifnull(last_set_state.over(file_window)) + col("n_flips")) % 2 == 1
    is_unclosed = col("is_open") & lead("_count").over(file_window).isNull()
    is_closed_midfield = lag("is_open").over(file_window) & closes_quote_midfield(line)
    return (
        _with_split_counts(text_df.filter(line.contains('"')))
        .withColumn("n_flips", n_flips)
        .withColumn("is_open", is_open)
        .withColumn("is_broken", is_unclosed | is_closed_midfield)
        .filter("is_broken")
        .select("_file")
        .distinct()
    )


def _require_non_null(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    errors = {name: raise_error(f"A row in {source} has no {name}") for name in columns}
    return df.withColumns(
        {name: coalesce(name, error) for name, error in errors.items()}
    )


def _scan_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    options: dict[str, str | bool],
) -> DataFrame:
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**(_DIALECT | strict_options | options)).csv(
        paths, schema
    )
