"""Trading activity aggregations. Approximate metrics use sketches, which merge in bounded memory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.dates import month_number, month_start
from lotbook.functions.flags import first_true_flag
from lotbook.functions.numbers import (
    round_to_cents,
    money_sum,
    price_ratio,
    cast_shares,
)
from lotbook.operators.keyed import lookup_join, all_not_null, spread
from lotbook.operators.trades import BUY, REINVESTMENT, SELL, is_type, trade_amount
from lotbook.schemas import HOLDING_KEY

# A HyperLogLog sketch with 2^13 buckets has a standard error of about 1.2 percent.
ACCOUNT_SKETCH_BITS = 13
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000
RETURN_QUANTILES = {"return_p05": 0.05, "return_p50": 0.5, "return_p95": 0.95}

_ROLLUP_COLUMNS = ["account", "trade_year", "trade_month"]


def _count_distinct_symbols(dated_trades: DataFrame) -> DataFrame:
    """Count distinct ``symbols`` exactly at each rollup level, using a month bitmask per holding and year."""
    month_masks = dated_trades.groupBy(*HOLDING_KEY, "trade_year").agg(
        F.expr("bit_or(shiftleft(1, trade_month)) AS months")
    )
    monthly_counts = [F.sum(F.getbit("months", F.lit(month))) for month in range(1, 13)]
    # Index 0 holds the full-year count; indices 1-12 hold the monthly counts.
    yearly_counts = (
        spread(month_masks, _ROLLUP_COLUMNS[:2])
        .groupBy(*_ROLLUP_COLUMNS[:2])
        .agg(F.array(F.count("*"), *monthly_counts).alias("counts"))
    )
    counts = yearly_counts.select(
        *_ROLLUP_COLUMNS[:2], F.posexplode("counts").alias("trade_month", "symbols")
    )
    symbol_count = F.count_distinct("symbol").alias("symbols")
    level_counts = [
        counts.filter("symbols > 0").withColumn(
            "trade_month", F.nullifzero("trade_month")
        ),
        dated_trades.groupBy("account").agg(symbol_count),
        dated_trades.agg(symbol_count),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), level_counts
    )


def activity_rollup(trades: DataFrame) -> DataFrame:
    """Roll up trade counts, distinct symbols and amounts by account, year and month, with a grand total.

    Symbols are counted separately: inside the rollup, a task would hold every sum for each level and symbol.
    """
    amount_types = {"bought": BUY, "reinvested": REINVESTMENT, "sold": SELL}
    dated_trades = trades.withColumns(
        {"trade_year": F.year("trade_date"), "trade_month": F.month("trade_date")}
    )
    monthly_totals = dated_trades.groupBy(*_ROLLUP_COLUMNS).agg(
        F.count("*").alias("trades"),
        *[
            money_sum(
                F.when(is_type(trade_type), round_to_cents(trade_amount()))
            ).alias(name)
            for name, trade_type in amount_types.items()
        ],
    )
    # A rollup duplicates each input row per level, so run it on pre-aggregated rows.
    rollup = spread(monthly_totals, ["account"]).rollup(*_ROLLUP_COLUMNS)
    sums = rollup.agg(
        F.sum("trades").alias("trades"),
        *[money_sum(name).alias(name) for name in amount_types],
    )
    totals = lookup_join(
        sums,
        _count_distinct_symbols(dated_trades).hint("merge"),
        _ROLLUP_COLUMNS,
        nulls_match=True,
    )
    level_conditions = {
        "month": all_not_null("trade_month"),
        "year": all_not_null("trade_year"),
        "account": all_not_null("account"),
        "all": F.lit(True),
    }
    return totals.select(
        first_true_flag(level_conditions).alias("level"),
        *_ROLLUP_COLUMNS,
        "trades",
        "symbols",
        *amount_types,
    )


def reinvested_dividends(trades: DataFrame) -> DataFrame:
    """Sum reinvested dividends per holding and year, with a running total and year-over-year growth factor."""
    yearly_dividends = (
        trades.filter(is_type(REINVESTMENT))
        .groupBy(*HOLDING_KEY, F.year("trade_date").alias("paid_year"))
        .agg(
            F.count("*").alias("payments"),
            cast_shares(F.sum("shares")).alias("shares_added"),
            money_sum(round_to_cents(trade_amount())).alias("amount"),
        )
    )
    year_window = Window.partitionBy(*HOLDING_KEY).orderBy("paid_year")
    previous_year_amount = F.max("amount").over(year_window.rangeBetween(-1, -1))
    return yearly_dividends.withColumns(
        {
            "amount_to_date": round_to_cents(F.sum("amount").over(year_window)),
            "growth": F.try_divide(
                F.col("amount").cast("double"), previous_year_amount
            ),
        }
    )


def frequent_symbols(trades: DataFrame, min_percent: int) -> DataFrame:
    """Return symbols that make up at least ``min_percent`` of a quarter's trades, using exact counts."""
    quarter_start = F.trunc("trade_date", "quarter").alias("quarter_start")
    counts = trades.groupBy(quarter_start, "symbol").agg(F.count("*").alias("trades"))
    quarter_totals = counts.groupBy("quarter_start").agg(
        F.sum("trades").alias("quarter_trades")
    )
    counts_with_totals = counts.join(F.broadcast(quarter_totals), "quarter_start")
    return counts_with_totals.filter(
        F.col("trades") * 100 >= F.col("quarter_trades") * min_percent
    )


def active_accounts(trades: DataFrame) -> DataFrame:
    """Estimate the distinct accounts trading each symbol, per month and over the trailing twelve months."""
    monthly_sketches = trades.groupBy(
        "symbol", month_number("trade_date").alias("month")
    ).agg(
        F.count("*").alias("trades"),
        F.hll_sketch_agg("account", ACCOUNT_SKETCH_BITS).alias("sketch"),
    )
    trailing_year = Window.partitionBy("symbol").orderBy("month").rangeBetween(-11, 0)
    return monthly_sketches.select(
        "symbol",
        month_start(F.col("month")).alias("month_start"),
        "trades",
        F.hll_sketch_estimate("sketch").alias("accounts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_year)).alias(
            "accounts_12m"
        ),
    )


def sale_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate quantiles of sale returns and holding periods, per symbol and overall (null symbol)."""
    sales = trades.filter(F.col("is_sale") & (F.col("purchase_price") > 0)).select(
        "symbol",
        (price_ratio(F.col("sell_price"), F.col("purchase_price")) - 1).alias(
            "sale_return"
        ),
        F.datediff("sell_date", "purchase_date").alias("days"),
    )
    return_quantiles = F.percentile_approx(
        "sale_return", list(RETURN_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sales.rollup("symbol").agg(
        F.count("*").alias("sale_count"),
        *[
            return_quantiles[index].alias(name)
            for index, name in enumerate(RETURN_QUANTILES)
        ],
        F.percentile_approx("days", 0.5, QUANTILE_ACCURACY)
        .cast("double")
        .alias("days_p50"),
    )
