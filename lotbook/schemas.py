"""Column names and declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STORED_DECIMAL = DecimalType(12, 4)
SHARE_COUNT = DecimalType(18, 4)
MONEY = DecimalType(18, 2)

WAREHOUSE_TABLES = ["portfolio", "cash", "prices"]

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "adj_close"]
BAR_VALUES = [*PRICE_COLUMNS, "volume"]

BAR_KEY = ["symbol", "bar_date"]
BALANCE_KEY = ["account", "cash_date"]
HOLDING_KEY = ["account", "symbol"]
# A sale references its purchase lot by these three columns.
LOT_KEY = ["symbol", "purchase_date", "purchase_price"]
ACCOUNT_LOT_KEY = ["account", *LOT_KEY]

_TRADE_FIELDS = {
    "transaction_type": StringType(),
    "account": StringType(),
    "symbol": StringType(),
    "purchase_date": DateType(),
    "shares": STORED_DECIMAL,
    "purchase_price": STORED_DECIMAL,
    "sell_date": DateType(),
    "sell_price": STORED_DECIMAL,
}
_BALANCE_FIELDS = {
    "cash_date": DateType(),
    "account": StringType(),
    "cash_amount": STORED_DECIMAL,
}
_FEED_BAR_FIELDS = {
    "bar_date": DateType(),
    **dict.fromkeys(PRICE_COLUMNS, DoubleType()),
    "volume": LongType(),
    "fetched_at": TimestampNTZType(),
}

TRADE_VALUES = list(_TRADE_FIELDS)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "raw_portfolio": _schema(
        sheet_row=LongType(), **dict.fromkeys(_TRADE_FIELDS, StringType())
    ),
    "raw_cash": _schema(
        sheet_row=LongType(), **dict.fromkeys(_BALANCE_FIELDS, StringType())
    ),
    "price_feed": _schema(
        delivery_id=LongType(), symbol=StringType(), **_FEED_BAR_FIELDS
    ),
    "index_feed": _schema(delivery_id=LongType(), **_FEED_BAR_FIELDS),
    "portfolio": _schema(trade_id=LongType(), **_TRADE_FIELDS),
    "cash": _schema(cash_id=LongType(), **_BALANCE_FIELDS),
    "prices": _schema(
        prices_id=LongType(),
        bar_date=DateType(),
        **dict.fromkeys(PRICE_COLUMNS, STORED_DECIMAL),
        volume=LongType(),
        symbol=StringType(),
    ),
    "ledger_edits": _schema(
        edit_id=LongType(),
        trade_id=LongType(),
        edit_kind=StringType(),
        edited_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        **_TRADE_FIELDS,
    ),
}
