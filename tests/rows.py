"""Helpers for building synthetic input rows and writing them as Parquet tables."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lotbook.schemas import PRICE_COLUMNS, SCHEMAS

ACCOUNT = "Roth IRA"
INDEX = "^GSPC"


def buy(symbol, day, shares, price, account=ACCOUNT, kind="buy") -> dict:
    return {
        "transaction_type": kind,
        "account": account,
        "symbol": symbol,
        "purchase_date": day,
        "shares": shares,
        "purchase_price": price,
    }


def sell(lot: dict, day, shares, price) -> dict:
    return {
        **lot,
        "transaction_type": "sell",
        "shares": shares,
        "sell_date": day,
        "sell_price": price,
    }


def bar(symbol, day, price, **overrides) -> dict:
    return {
        "symbol": symbol,
        "bar_date": day,
        **dict.fromkeys(PRICE_COLUMNS, price),
        "volume": 0,
        **overrides,
    }


def edit(edit_id, trade_id, kind, edited_at, trade=None) -> dict:
    timestamps = {"edited_at": edited_at, "received_at": edited_at}
    return {
        "edit_id": edit_id,
        "trade_id": trade_id,
        "edit_kind": kind,
        **timestamps,
        **(trade or {}),
    }


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing IDs default to the 1-based row number, other values to null."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        {schema.names[0]: row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return pa.table(
        [
            [_cast_value(row.get(field.name), field.type) for row in records]
            for field in schema
        ],
        schema=schema,
    )


def create_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path | str, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given table. Any other table that does not exist yet is created empty."""
    for name in SCHEMAS:
        table_dir = Path(data_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _to_arrow_table(name, tables.get(name, [])),
                table_dir / f"{uuid4().hex}.parquet",
            )
    return str(data_dir)
