"""Preview the stored history or export it to CSV, sorted by series and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators.ordering import preview, series_sort_columns, sort_series
from demandloom.schema import FIELDS
from demandloom.sources.csv_files import CsvTable, with_file_position
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.tables import read_history
from demandloom.spec import HISTORY_SERIES


def preview_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records ordered by region, service, date and id."""
    history_df = read_history(spark, data_dir)
    return preview(history_df, series_sort_columns(history_df, HISTORY_SERIES))


def export_and_reload_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sorted history to the CSV table ``export`` and read it back.

    ``sort_position`` is each row's position in the exported files. The round trip preserves all
    values, except that a key matching a null token, such as ``NA``, is read back as null.
    """
    table = CsvTable(
        spark, f"{resolve_output_folder(spark, output, 'export_and_reload_csv')}/export"
    )
    reloaded_df = table.replace(
        sort_series(read_history(spark, data_dir), HISTORY_SERIES)
    )
    indexed_df = with_file_position(reloaded_df, "sort_position")
    return indexed_df.select("record_id", "sort_position", *FIELDS)
