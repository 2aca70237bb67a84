"""Readers for exported ledger tabs: CSV files with a header row, or a Parquet table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.schemas import SCHEMAS
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources.files import join_path, exists
from lotbook.sources.records import ExportError, HeaderError, read_records
from lotbook.sources.tables import table_path

ROW_NUMBER = "sheet_row"

ExtraCellsHandler = Callable[[DataFrame], object]


def _raise_on_extra_cells(surplus: DataFrame) -> None:
    if record := surplus.first():
        raise ExportError(
            f"{record.file} has a record with more cells than its header: {record.cells}"
        )


def read_csv_tab(
    spark: SparkSession,
    data_dir: str,
    tab: str,
    settings: Settings = DEFAULTS,
    on_extra_cells: ExtraCellsHandler = _raise_on_extra_cells,
) -> DataFrame:
    """Read ``<tab>.csv`` and add ``cell_count``. Empty cells become null; other values are unchanged.

    Records with more cells than their header (e.g. from an unquoted ``1,234.50``) cannot be mapped to
    columns. They are passed intact to ``on_extra_cells`` as ``file``, ``record_number`` and ``cells``.

    Raises:
        HeaderError: if a file is missing a required column, or there are no files.
        ExportError: if quoting is malformed or, by default, if a record has extra cells.
    """
    value_cols = [name for name in SCHEMAS[tab].names if name != ROW_NUMBER]
    required_cols = value_cols if settings.number_rows else [ROW_NUMBER, *value_cols]
    records = read_records(
        spark, join_path(data_dir, f"{tab}.csv"), required_cols, dict(settings.headers)
    )
    on_extra_cells(
        records.filter("has_surplus").select("file", "record_number", "cells")
    )
    row_number = (
        F.col("record_number" if settings.number_rows else ROW_NUMBER)
        .cast("long")
        .alias(ROW_NUMBER)
    )
    return records.filter("NOT has_surplus").select(
        row_number, *value_cols, F.size("cells").alias("cell_count")
    )


def read_tab(
    spark: SparkSession,
    data_dir: str,
    tab: str,
    settings: Settings = DEFAULTS,
    on_extra_cells: ExtraCellsHandler = _raise_on_extra_cells,
) -> DataFrame:
    """Read a tab's columns by name from ``<tab>.csv`` if it exists, otherwise from ``<tab>.parquet``."""
    if exists(spark, join_path(data_dir, f"{tab}.csv")):
        return read_csv_tab(spark, data_dir, tab, settings, on_extra_cells).drop(
            "cell_count"
        )
    path = table_path(data_dir, tab)
    df = spark.read.parquet(path)
    if missing_cols := [name for name in SCHEMAS[tab].names if name not in df.columns]:
        raise HeaderError(f"{path} lacks these columns: {', '.join(missing_cols)}")
    value_cols = [
        F.nullif(F.col(name), F.lit("")).alias(name)
        for name in SCHEMAS[tab].names
        if name != ROW_NUMBER
    ]
    return df.select(F.col(ROW_NUMBER).cast("long"), *value_cols)
