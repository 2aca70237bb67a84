"""Warehouse storage. Each full refresh adds a numbered *load*: a data directory with the three tables.

A load becomes visible only once all three tables are written, and earlier loads are never modified.
Readers therefore never see a truncated or partially written table, even after a failure.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotbook.schemas import SCHEMAS, WAREHOUSE_TABLES
from lotbook.session import run_concurrently
from lotbook.sources import files
from lotbook.sources.tables import table_path

_LOAD_PREFIX = "load-"


def _list_loads(spark: SparkSession, warehouse_dir: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, warehouse_dir)
        if name.startswith(_LOAD_PREFIX)
    ]


def write_load(
    spark: SparkSession, warehouse_dir: str, build_table: Callable[[str], DataFrame]
) -> str:
    """Write each table from ``build_table`` to a new load with its declared schema, and return the load directory."""
    last_load_id = max(
        (
            int(name.removeprefix(_LOAD_PREFIX))
            for name in _list_loads(spark, warehouse_dir)
        ),
        default=0,
    )
    load_dir = files.join_path(warehouse_dir, f"{_LOAD_PREFIX}{last_load_id + 1:06d}")

    def write_table(table: str) -> None:
        df = build_table(table).select(*SCHEMAS[table].names).to(SCHEMAS[table])
        if "account" in df.columns:
            # Sorting lets Parquet readers skip most of each file when filtering on one account.
            df = df.sortWithinPartitions("account")
        files.write_new(df, table_path(load_dir, table))

    run_concurrently(spark, [partial(write_table, table) for table in WAREHOUSE_TABLES])
    return load_dir


def get_latest_load(spark: SparkSession, warehouse_dir: str) -> str:
    """Return the directory of the latest completed load."""
    for name in reversed(_list_loads(spark, warehouse_dir)):
        load_dir = files.join_path(warehouse_dir, name)
        if all(
            files.is_complete(spark, table_path(load_dir, table))
            for table in WAREHOUSE_TABLES
        ):
            return load_dir
    raise FileNotFoundError(f"{warehouse_dir} holds no complete load")
