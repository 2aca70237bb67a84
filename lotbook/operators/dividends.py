"""Infer dividends from adjusted prices and reconcile them with reinvestments in the ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.numbers import coalesce_zero
from lotbook.operators.bars import get_daily_bars, previous_bar_value
from lotbook.operators.keyed import lookup_join
from lotbook.operators.trades import (
    REINVESTMENT,
    compute_daily_positions,
    is_type,
    trade_amount,
)
from lotbook.schemas import HOLDING_KEY

# Below this price or adjustment factor increase, four decimal places are too coarse to detect a dividend.
MIN_PRICE = 1
MIN_FACTOR_RISE = Decimal("1.001")


def infer_dividend_days(prices: DataFrame) -> DataFrame:
    """Infer dividend dates and per-share amounts from increases in the adjustment factor (adjusted close / close)."""
    close = F.col("close_price")
    adj_close = F.col("adj_close")
    bars = get_daily_bars(prices, "close_price", "adj_close").filter(
        (close >= MIN_PRICE) & (adj_close >= MIN_PRICE)
    )
    # Cross-multiply the current and previous adjustment factors to compare them exactly.
    factors = bars.withColumns(
        {
            "now": adj_close * previous_bar_value(close),
            "before": previous_bar_value(adj_close) * close,
        }
    )
    return factors.filter(F.col("now") > F.col("before") * MIN_FACTOR_RISE).select(
        "symbol",
        F.col("bar_date").alias("dividend_date"),
        ((F.col("now") - F.col("before")).cast("double") / adj_close).alias(
            "per_share"
        ),
    )


def reconcile_dividends(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the amounts ``due`` and ``reinvested`` for each holding and dividend date.

    A position is valid from the day after a trade through the day of the next trade. Each interval is
    checked against all dividend dates for its symbol, of which there are only a few per year.
    """
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("trade_date")
    reinvested = (
        F.sum(F.when(is_type(REINVESTMENT), trade_amount()))
        .cast("double")
        .alias("reinvested")
    )
    position_intervals = (
        compute_daily_positions(trades, reinvested)
        .withColumn("next_date", F.lead("trade_date").over(holding_window))
        .withColumn("next_reinvested", F.lead("reinvested").over(holding_window))
        .filter(F.col("position") > 0)
    )
    dividend_date = F.col("dividend_date")
    next_date = F.col("next_date")
    return (
        lookup_join(position_intervals, infer_dividend_days(prices), ["symbol"])
        .filter(
            (dividend_date > F.col("trade_date"))
            & (next_date.isNull() | (dividend_date <= next_date))
        )
        .select(
            *HOLDING_KEY,
            dividend_date,
            F.col("position").alias("shares_held"),
            "per_share",
            (F.col("position") * F.col("per_share")).alias("due"),
            coalesce_zero(
                F.when(dividend_date == next_date, F.col("next_reinvested"))
            ).alias("reinvested"),
        )
    )
