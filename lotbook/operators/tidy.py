"""Normalize the warehouse tables' string columns for comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.text import canonicalize, trim_to_null
from lotbook.operators.trades import TRADE_TYPES


def normalize_ledger(portfolio: DataFrame) -> DataFrame:
    """Canonicalize the ledger's account and symbol, and lowercase its transaction type."""
    txn_type = F.col("transaction_type")
    return portfolio.withColumns(
        {
            # This expression is inlined into every filter on the type, so standard values take a fast path.
            "transaction_type": F.when(txn_type.isin(*TRADE_TYPES), txn_type).otherwise(
                F.lower(trim_to_null(txn_type))
            ),
            "account": canonicalize("account"),
            "symbol": canonicalize("symbol"),
        }
    )


def normalize_prices(prices: DataFrame) -> DataFrame:
    """Canonicalize the symbol of stored bars, keeping the original as ``stored_symbol`` for predicate pushdown."""
    return prices.withColumns(
        {"stored_symbol": F.col("symbol"), "symbol": canonicalize("symbol")}
    )


def normalize_feed(price_feed: DataFrame) -> DataFrame:
    """Canonicalize the price feed's symbols and drop bars without one."""
    return price_feed.withColumn("symbol", canonicalize("symbol")).filter(
        F.col("symbol").isNotNull()
    )


def normalize_cash(cash: DataFrame) -> DataFrame:
    """Canonicalize the account of each cash row."""
    return cash.withColumn("account", canonicalize("account"))
