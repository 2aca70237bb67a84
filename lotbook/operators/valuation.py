"""Account valuation over time. Positions are the net of all trades, without lot matching."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.dates import month_end, month_number, months_until_next
from lotbook.functions.numbers import (
    round_to_cents,
    money_sum,
    coalesce_zero,
    cast_shares,
    zero_if_negligible,
)
from lotbook.functions.text import canonical_literal
from lotbook.operators.bars import get_positive_bars
from lotbook.operators.benchmark import (
    Timeline,
    get_positive_benchmark_series,
    with_benchmark_level_asof,
)
from lotbook.operators.cash import daily_balances
from lotbook.operators.keyed import lookup_join, all_not_null
from lotbook.operators.trades import (
    compute_daily_positions,
    external_flow,
    signed,
    trade_amount,
)
from lotbook.schemas import HOLDING_KEY, STORED_DECIMAL


def compute_daily_value(
    trades: DataFrame, cash: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Compute one account's position count, market value and cash for each day with a benchmark close.

    A symbol's contribution changes only on a trade or a new bar. Taking a running sum of the daily deltas
    avoids a cross join of symbols and dates, and leaves the final window with one row per day.
    """
    closes = get_positive_bars(prices, "close_price").withColumnRenamed(
        "bar_date", "value_date"
    )
    net_trades = trades.groupBy("symbol", F.col("trade_date").alias("value_date")).agg(
        cast_shares(F.sum(signed(F.col("shares")))).alias("net_shares")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("value_date")
    position = cast_shares(coalesce_zero(F.sum("net_shares").over(symbol_window)))
    price = F.last("close_price", ignorenulls=True).over(symbol_window)
    measures = {
        "positions": (position != 0).cast("long"),
        "unpriced": ((position != 0) & price.isNull()).cast("long"),
        "market_value": coalesce_zero(round_to_cents(position * price)),
    }
    deltas = (
        net_trades.unionByName(closes, allowMissingColumns=True)
        .withColumns(measures)
        .select(
            "value_date",
            (
                (F.col("symbol") == canonical_literal(benchmark))
                & all_not_null("close_price")
            ).alias("is_trading_day"),
            *[
                (F.col(name) - coalesce_zero(F.lag(name).over(symbol_window))).alias(
                    name
                )
                for name in measures
            ],
        )
    )
    balances = daily_balances(cash).select(
        F.col("cash_date").alias("value_date"), "cash_amount"
    )
    daily_totals = (
        deltas.unionByName(balances, allowMissingColumns=True)
        .groupBy("value_date")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.max("cash_amount").alias("cash_amount"),
            F.bool_or("is_trading_day").alias("is_trading_day"),
        )
    )
    cumulative_window = Window.orderBy("value_date")
    market_value = round_to_cents(
        coalesce_zero(F.sum("market_value").over(cumulative_window))
    )
    cash_amount = coalesce_zero(
        F.last("cash_amount", ignorenulls=True).over(cumulative_window)
    ).cast(STORED_DECIMAL)
    daily_values = daily_totals.withColumns(
        {
            "positions": F.sum("positions").over(cumulative_window),
            "unpriced": F.sum("unpriced").over(cumulative_window),
            "market_value": market_value,
            "cash_amount": cash_amount,
            "total_value": (market_value + cash_amount).cast("decimal(18,4)"),
        }
    )
    return daily_values.filter("is_trading_day").drop("is_trading_day")


def _get_month_end_closes(prices: DataFrame, end_date: date) -> DataFrame:
    """Return each symbol's last positive close as of every month end, forward-filled from its first bar."""
    closes = (
        get_positive_bars(prices.filter(F.col("bar_date") <= end_date), "close_price")
        .groupBy("symbol", month_number("bar_date").alias("month"))
        .agg(F.max_by("close_price", "bar_date").alias("close_price"))
    )
    months = months_until_next(
        "month", Window.partitionBy("symbol").orderBy("month"), end_date
    )
    return closes.withColumn("months", months).select(
        "symbol", F.explode("months").alias("month"), "close_price"
    )


def compute_month_end_values(
    trades: DataFrame, prices: DataFrame, end_date: date
) -> DataFrame:
    """Compute each account's month-end position count, market value and net investment since its first trade."""
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("month")
    holdings = (
        trades.filter(F.col("trade_date") <= end_date)
        .groupBy(*HOLDING_KEY, month_number("trade_date").alias("month"))
        .agg(
            F.sum(signed(F.col("shares"))).alias("net_shares"),
            F.sum(signed(round_to_cents(trade_amount()))).alias("net_amount"),
        )
        .select(
            *HOLDING_KEY,
            cast_shares(F.sum("net_shares").over(holding_window)).alias("position"),
            round_to_cents(F.sum("net_amount").over(holding_window)).alias("invested"),
            months_until_next("month", holding_window, end_date).alias("months"),
        )
        .select(
            *HOLDING_KEY, "position", "invested", F.explode("months").alias("month")
        )
    )
    priced_holdings = lookup_join(
        holdings, _get_month_end_closes(prices, end_date), ["symbol", "month"], "left"
    )
    monthly_values = priced_holdings.groupBy("account", "month").agg(
        F.count_if(F.col("position") != 0).alias("positions"),
        money_sum(round_to_cents(F.col("position") * F.col("close_price"))).alias(
            "market_value"
        ),
        money_sum("invested").alias("net_invested"),
    )
    return monthly_values.withColumn(
        "month", month_end(F.col("month"))
    ).withColumnRenamed("month", "month_end")


def compute_closing_values(
    trades: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute the ``market_value`` on ``as_of`` for each account that had traded by that date."""
    closes = (
        get_positive_bars(prices.filter(F.col("bar_date") <= as_of), "close_price")
        .groupBy("symbol")
        .agg(F.max_by("close_price", "bar_date").alias("close_price"))
    )
    positions = (
        trades.filter(F.col("trade_date") <= as_of)
        .groupBy(*HOLDING_KEY)
        .agg(cast_shares(F.sum(signed(F.col("shares")))).alias("position"))
    )
    position_value = round_to_cents(F.col("position") * F.col("close_price"))
    priced_positions = lookup_join(positions, closes, ["symbol"], "left")
    return priced_positions.groupBy("account").agg(
        money_sum(position_value).alias("market_value")
    )


def compute_shadow_portfolio(
    trades: DataFrame, prices: DataFrame, benchmark: str, end_date: date
) -> DataFrame:
    """Compute each account's month-end units and value as if its cash flows were invested in the benchmark."""
    series = Timeline.of(get_positive_benchmark_series(prices, benchmark))
    level = F.coalesce("level", series.level(0)).cast("double")
    account_window = Window.partitionBy("account").orderBy("month")
    monthly_units = (
        with_benchmark_level_asof(
            trades.filter(F.col("trade_date") <= end_date), series, level="trade_date"
        )
        .withColumn("units", external_flow().cast("double") / level)
        .groupBy("account", month_number("trade_date").alias("month"))
        .agg(F.sum("units").alias("units"))
        .select(
            "account",
            zero_if_negligible(F.sum("units").over(account_window)).alias("units"),
            months_until_next("month", account_window, end_date).alias("months"),
        )
        .select("account", "units", F.explode("months").alias("month"))
        .withColumn("month_end", month_end(F.col("month")))
    )
    return with_benchmark_level_asof(monthly_units, series, level="month_end").select(
        "account", "month_end", "units", (F.col("units") * level).alias("shadow_value")
    )


def holding_spells(trades: DataFrame) -> DataFrame:
    """Find the contiguous periods in which an account's end-of-day position in a symbol was positive."""
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("trade_date")
    is_held = F.col("position") > 0
    was_held = F.col("position") - F.col("net_shares") > 0
    return (
        compute_daily_positions(trades, F.count("*").alias("trades"))
        .filter(is_held | was_held)
        .withColumn(
            "spell_number", F.count_if(~was_held).over(holding_window).cast("int")
        )
        .groupBy(*HOLDING_KEY, "spell_number")
        .agg(
            F.min("trade_date").alias("opened_on"),
            F.max(F.when(~is_held, F.col("trade_date"))).alias("closed_on"),
            F.max("position").alias("peak_shares"),
            F.sum("trades").alias("trades"),
        )
    )
