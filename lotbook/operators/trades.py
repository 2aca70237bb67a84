"""Filter the ledger to the trades used in downstream calculations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.numbers import cast_shares
from lotbook.operators.keyed import all_not_null
from lotbook.schemas import ACCOUNT_LOT_KEY, HOLDING_KEY

# Transaction types that change a position. A reinvestment uses a dividend to buy more of the same holding.
BUY = "buy"
REINVESTMENT = "reinvestment"
SELL = "sell"
TRADE_TYPES = (BUY, REINVESTMENT, SELL)


def is_type(*types: str) -> Column:
    """Return a predicate matching any of the given transaction types."""
    return F.col("transaction_type").isin(*types)


def get_share_movements(ledger: DataFrame) -> DataFrame:
    """Return all purchases and sales, including incomplete ones, with an ``is_sale`` flag."""
    return ledger.filter(is_type(*TRADE_TYPES)).withColumn("is_sale", is_type(SELL))


def get_account_movements(ledger: DataFrame) -> DataFrame:
    """Return the rows of ``get_share_movements`` with a non-null account."""
    return get_share_movements(ledger).filter(all_not_null("account"))


def with_trade_date_and_price(movements: DataFrame) -> DataFrame:
    """Add ``trade_date`` and ``trade_price`` from the sell columns for sales and the purchase columns otherwise."""
    is_sale = F.col("is_sale")
    return movements.withColumns(
        {
            "trade_date": F.when(is_sale, F.col("sell_date")).otherwise(
                F.col("purchase_date")
            ),
            "trade_price": F.when(is_sale, F.col("sell_price")).otherwise(
                F.col("purchase_price")
            ),
        }
    )


def complete_trades(ledger: DataFrame) -> DataFrame:
    """Return purchases and sales with a positive share count and all fields required for their type."""
    sale_is_complete = ~F.col("is_sale") | all_not_null("sell_date", "sell_price")
    is_complete = (
        all_not_null(*ACCOUNT_LOT_KEY) & (F.col("shares") > 0) & sale_is_complete
    )
    return with_trade_date_and_price(get_share_movements(ledger).filter(is_complete))


def when_sale(value: Column | str) -> Column:
    """Return the value for sales and null for purchases."""
    return F.when(F.col("is_sale"), F.col(value) if isinstance(value, str) else value)


def when_purchase(value: Column | str) -> Column:
    """Return the value for purchases and null for sales."""
    return F.when(~F.col("is_sale"), F.col(value) if isinstance(value, str) else value)


def signed(value: Column) -> Column:
    """Negate the value for sales and leave it unchanged for purchases."""
    return F.when(F.col("is_sale"), -value).otherwise(value)


def trade_amount() -> Column:
    """Return the unrounded trade amount: shares times price."""
    return F.col("shares") * F.col("trade_price")


def external_flow() -> Column:
    """Return a trade's external cash flow into the portfolio. Reinvested dividends are internal, so count as zero."""
    return F.when(is_type(REINVESTMENT), 0).otherwise(signed(trade_amount()))


def compute_daily_positions(trades: DataFrame, *measures: Column) -> DataFrame:
    """Compute each holding's end-of-day ``position`` and the given ``measures`` for every trade date.

    Trades are netted by day first, so each window partition has at most one row per day.
    """
    daily_totals = trades.groupBy(*HOLDING_KEY, "trade_date").agg(
        cast_shares(F.sum(signed(F.col("shares")))).alias("net_shares"), *measures
    )
    cumulative_window = Window.partitionBy(*HOLDING_KEY).orderBy("trade_date")
    return daily_totals.withColumn(
        "position", cast_shares(F.sum("net_shares").over(cumulative_window))
    )
