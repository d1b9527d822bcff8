"""Split uploaded CSV files into records, match their columns by name, and profile them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from demandloom.functions.csv_text import (
    ends_inside_quotes,
    split_fields,
    split_records,
)
from demandloom.functions.parsing import is_integer, parse_number, null_if_missing
from demandloom.functions.times import from_epoch_micros
from demandloom.schema import FIELDS
from demandloom.sources.scratch import resolve_output_folder, stage
from demandloom.sources.store import save_tables
from demandloom.sources.tables import read_uploads

UPLOAD_COLUMNS = (*FIELDS, "note")
RECORD_KEY = ("file_id", "record_no")

_RECORDS_PER_BLOCK = 4096


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of UTF-8 CSV files, each under 2 GB, as an uploads table.

    ``file_id`` is a hash of the path, so it is stable when other files are added or removed.
    """
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            xxhash64("path").alias("file_id"),
            col("_metadata.file_name").alias("file_name"),
            from_epoch_micros(unix_micros("modificationTime")).alias("landed_at"),
            col("content").cast("string").alias("content"),
        )
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one row per data record, with its ``status``, fields and ``raw_text``.

    Columns are matched by exact name, using the first occurrence of a duplicate name. A field is
    null if it is absent, is a missing-value token, or is in a record whose status isn't ``ok``.
    """
    column_indices = array(
        *[array_position("header", name).cast("int") - 1 for name in UPLOAD_COLUMNS]
    )
    fields = {
        name: expr(f"if(status = 'ok', get(fields, about_header[{index}]), NULL)")
        for index, name in enumerate(UPLOAD_COLUMNS)
    }
    return (
        _split_records(uploads, about_header=column_indices)
        .withColumns(fields)
        .withColumns({name: null_if_missing(name) for name in UPLOAD_COLUMNS})
        .select(*RECORD_KEY, "status", *UPLOAD_COLUMNS, "raw_text")
    )


def filter_well_formed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed records from the output of ``parse_uploads``."""
    return parsed_df.filter(col("status") == "ok").select(*RECORD_KEY, *UPLOAD_COLUMNS)


def load_uploads(uploads: DataFrame, output: str) -> DataFrame:
    """Save well-formed records as ``raw`` and malformed ones as ``quarantine``; return them all."""
    is_malformed = col("status") != "ok"
    malformed_text = when(is_malformed, col("raw_text"))
    parsed_df = stage(parse_uploads(uploads).withColumn("raw_text", malformed_text))
    reason = col("status").alias("reason")
    malformed_df = parsed_df.filter(is_malformed).select(
        *RECORD_KEY, reason, "raw_text"
    )
    save_tables(
        output,
        {"raw": filter_well_formed_records(parsed_df), "quarantine": malformed_df},
    )
    return parsed_df.drop("raw_text")


def infer_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file from its well-formed records.

    A column is ``bigint`` if all values are integers and none are missing, and ``double`` if all
    non-null values are numeric. Otherwise, or if there are no records, it is ``string``.
    """
    text = col("text")
    cells_df = (
        _split_records(uploads, about_header=lit(None).cast("int"))
        .filter(col("status") == "ok")
        .select(
            "file_id", "fields", explode(sequence(lit(1), "width")).alias("column_no")
        )
        .withColumn("text", try_element_at("fields", "column_no"))
        .withColumn("text", null_if_missing("text"))
    )
    counts_df = cells_df.groupBy("file_id", "column_no").agg(
        count(text).alias("n_values"),
        count_if(text.isNull()).alias("n_missing"),
        count(parse_number("text")).alias("n_numbers"),
        count_if(is_integer(text)).alias("n_whole"),
    )
    inferred_type = (
        when(col("n_whole") == col("n_values") + col("n_missing"), "bigint")
        .when(col("n_numbers") == col("n_values"), "double")
        .otherwise("string")
    )
    columns_df = _files(uploads).select(
        "file_id", posexplode("header").alias("place", "column_name")
    )
    return (
        columns_df.withColumn("column_no", col("place") + 1)
        .join(counts_df, ["file_id", "column_no"], "left")
        .withColumn("inferred_type", inferred_type)
        .select(
            "file_id",
            "column_no",
            "column_name",
            "inferred_type",
            "n_values",
            "n_missing",
        )
        .fillna(0, ["n_values", "n_missing"])
    )


def read_demand_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all uploads into one raw table, and quarantine malformed records with the reason."""
    output = resolve_output_folder(spark, output, "read_demand_files")
    return load_uploads(read_uploads(spark, data_dir), output)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every upload to detect schema drift before loading."""
    return infer_schemas(read_uploads(spark, data_dir))


def _files(uploads: DataFrame) -> DataFrame:
    files_df = uploads.select("file_id", split_records(col("content")).alias("records"))
    return files_df.withColumn("header", split_fields(get("records", 0)))


def _split_records(uploads: DataFrame, about_header: Column) -> DataFrame:
    """Split files into numbered records with ``fields``, ``status`` and header metadata.

    Only finding record boundaries requires a sequential scan of a file. The records are then
    repartitioned in blocks, so the remaining work on a very large file runs in parallel.
    """
    data_records = F.slice("records", 2, greatest(array_size("records"), lit(0)))
    status = (
        when(ends_inside_quotes(col("raw_text")), "unclosed_quote")
        .when(size("fields") > col("width"), "too_many_fields")
        .otherwise("ok")
    )
    return (
        _files(uploads)
        .withColumns({"width": size("header"), "about_header": about_header})
        .select(
            "file_id",
            "width",
            "about_header",
            posexplode(data_records).alias("place", "raw_text"),
        )
        .repartition("file_id", floor(col("place") / _RECORDS_PER_BLOCK))
        .withColumn("record_no", col("place").cast("long") + 1)
        .withColumn("fields", split_fields(col("raw_text")))
        .withColumn("status", status)
    )
