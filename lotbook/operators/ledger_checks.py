"""Data quality checks for ledger rows that load successfully but would distort the reports.

Invalid rows are rare. Their keys are found by aggregation and materialized, so Spark has accurate size
statistics when deciding whether joining them back to the ledger requires a shuffle.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.flags import all_true_flags
from lotbook.functions.numbers import coalesce_zero
from lotbook.operators.bars import get_daily_bars, symbol_window
from lotbook.operators.keyed import semi_join, lookup_join, all_not_null, top_n_per_key
from lotbook.operators.lots import compute_lot_balances
from lotbook.operators.running import (
    after,
    before,
    running_max,
    running_min,
    apply_running_windows,
    total,
)
from lotbook.operators.trades import (
    BUY,
    REINVESTMENT,
    SELL,
    TRADE_TYPES,
    is_type,
    get_share_movements,
)
from lotbook.schemas import ACCOUNT_LOT_KEY, HOLDING_KEY, TRADE_VALUES
from lotbook.sources.scratch import materialize

# Maximum age of the bar used to validate a trade price, and the relative tolerance around its low-high range.
MAX_BAR_AGE_DAYS = 5
RANGE_TOLERANCE = Decimal("0.05")


def get_violation_conditions() -> dict[str, Column]:
    """Map each bookkeeping rule name to a condition that is true for rows violating it."""
    return {
        "unknown_type": ~all_not_null("transaction_type") | ~is_type(*TRADE_TYPES),
        "missing_field": ~all_not_null(*ACCOUNT_LOT_KEY, "shares"),
        "nonpositive_shares": F.col("shares") <= 0,
        "nonpositive_price": F.least("purchase_price", "sell_price") <= 0,
        "incomplete_sale": is_type(SELL) & ~all_not_null("sell_date", "sell_price"),
        "sale_before_purchase": F.col("sell_date") < F.col("purchase_date"),
        "sale_fields_on_purchase": (
            is_type(BUY, REINVESTMENT)
            & (all_not_null("sell_date") | all_not_null("sell_price"))
        ),
    }


def find_rule_violations(ledger: DataFrame) -> DataFrame:
    """Return one row per trade and violated bookkeeping ``rule``."""
    return ledger.select(
        "trade_id", F.explode(all_true_flags(get_violation_conditions())).alias("rule")
    )


def find_duplicate_trades(ledger: DataFrame) -> DataFrame:
    """Return rows that duplicate all values of an earlier trade, with the original's ID and the number of copies."""
    non_empty = ledger.dropna(how="all", subset=TRADE_VALUES)
    duplicate_groups = materialize(
        non_empty.groupBy(*TRADE_VALUES)
        .agg(F.min("trade_id").alias("original_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        lookup_join(non_empty, duplicate_groups, TRADE_VALUES, nulls_match=True)
        .filter(F.col("trade_id") != F.col("original_id"))
        .select("trade_id", "original_id", "copies", *HOLDING_KEY, "shares")
    )


def find_oversold_lots(trades: DataFrame) -> DataFrame:
    """Return lots with more shares sold than purchased, each with the first sale that exceeded its balance."""
    lot_columns = [*ACCOUNT_LOT_KEY, "shares_purchased", "shares_sold"]
    oversold = materialize(
        compute_lot_balances(trades)
        .filter(F.col("current_shares") < 0)
        .select(*lot_columns)
    )
    all_sales = trades.filter("is_sale").select(
        *ACCOUNT_LOT_KEY, "sell_date", "trade_id", "shares"
    )
    sales = materialize(lookup_join(all_sales, oversold, ACCOUNT_LOT_KEY))

    sale_order = ["sell_date", "trade_id"]
    return (
        apply_running_windows(
            sales, ACCOUNT_LOT_KEY, before(sale_order, sold_before=total("shares"))
        )
        .filter(
            coalesce_zero("sold_before") + F.col("shares") > F.col("shares_purchased")
        )
        .groupBy(*lot_columns)
        .agg(F.min(F.struct(*sale_order)).alias("first"))
        .select(
            *lot_columns,
            F.col("first.trade_id").alias("first_trade_id"),
            F.col("first.sell_date").alias("first_date"),
        )
    )


def orphan_sales(ledger: DataFrame) -> DataFrame:
    """Return sales with no matching lot, suggesting the nearest lot of the same account and symbol."""
    movements = get_share_movements(ledger)
    has_key = all_not_null(*ACCOUNT_LOT_KEY)
    lot_keys = (
        movements.filter(has_key)
        .groupBy(*ACCOUNT_LOT_KEY)
        .agg(F.bool_and("is_sale").alias("is_unmatched"))
    )
    unmatched_keys = materialize(lot_keys.filter("is_unmatched"))

    purchases = movements.filter(has_key & ~F.col("is_sale")).select(*ACCOUNT_LOT_KEY)
    lots = materialize(
        semi_join(purchases, unmatched_keys.select(*HOLDING_KEY).distinct()).distinct()
    )
    suggestions = _find_nearest_lots(unmatched_keys.select(*ACCOUNT_LOT_KEY), lots)

    sales = movements.filter("is_sale").select("trade_id", *ACCOUNT_LOT_KEY, "shares")
    orphans = lookup_join(sales, unmatched_keys, ACCOUNT_LOT_KEY, "left").filter(
        ~has_key | F.col("is_unmatched")
    )
    return lookup_join(
        orphans.select(*sales.columns), suggestions, ACCOUNT_LOT_KEY, "left"
    )


def _find_nearest_lots(target_keys: DataFrame, lots: DataFrame) -> DataFrame:
    """Find the nearest existing lot for each target lot key, by purchase date and then by price.

    The nearest lot must be adjacent in sort order. Finding the adjacent purchase dates, then the adjacent
    prices on those dates, leaves at most four candidates regardless of how many lots the holding has.
    """
    adjacent_dates = _find_adjacent_purchase_days(target_keys, lots)
    probes = lookup_join(target_keys, adjacent_dates, [*HOLDING_KEY, "purchase_date"])
    lot_prices = lots.select(
        *HOLDING_KEY,
        F.col("purchase_date").alias("suggested_date"),
        "purchase_price",
        F.col("purchase_price").alias("offered"),
    )
    date_key = [*HOLDING_KEY, "suggested_date"]
    size_proxy = lot_prices.select(*date_key).union(
        target_keys.select(*HOLDING_KEY, "purchase_date")
    )
    adjacent_prices = apply_running_windows(
        probes.unionByName(lot_prices, allowMissingColumns=True),
        date_key,
        before(["purchase_price", "offered"], below=running_max("offered")),
        after(["purchase_price", "offered"], above=running_min("offered")),
        sized_like=size_proxy,
    )

    candidates = (
        adjacent_prices.filter(all_not_null("purchase_date"))
        .withColumn("suggested_price", F.explode(F.array("below", "above")))
        .filter(all_not_null("suggested_price"))
    )
    distance_order = [
        F.abs(F.datediff("suggested_date", "purchase_date")),
        F.abs(F.col("suggested_price") - F.col("purchase_price")),
        "suggested_date",
        "suggested_price",
    ]
    nearest = top_n_per_key(candidates, ACCOUNT_LOT_KEY, distance_order, 1, "place")
    return nearest.select(*ACCOUNT_LOT_KEY, "suggested_date", "suggested_price")


def _find_adjacent_purchase_days(target_keys: DataFrame, lots: DataFrame) -> DataFrame:
    """Find the holding's nearest purchase dates on or before, and on or after, each target date."""
    date_key = [*HOLDING_KEY, "purchase_date"]
    dates = (
        target_keys.select(*date_key, F.lit(True).alias("is_wanted"))
        .unionByName(lots.select(*date_key, F.lit(False).alias("is_wanted")))
        .groupBy(*date_key)
        .agg(
            F.bool_or("is_wanted").alias("is_wanted"),
            F.bool_or(~F.col("is_wanted")).alias("has_lot"),
        )
    )
    lot_date = F.when(F.col("has_lot"), F.col("purchase_date"))
    holding_window = Window.partitionBy(*HOLDING_KEY)
    adjacent_dates = F.array(
        F.max(lot_date).over(holding_window.orderBy("purchase_date")),
        F.min(lot_date).over(holding_window.orderBy(F.desc("purchase_date"))),
    )
    return (
        dates.withColumn("neighbours", F.array_distinct(adjacent_dates))
        .filter("is_wanted")
        .select(*date_key, F.explode("neighbours").alias("suggested_date"))
        .filter(all_not_null("suggested_date"))
    )


def find_off_market_trades(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return trades priced more than ``RANGE_TOLERANCE`` outside the range of their same-day or recent prior bar."""
    low = F.col("low_price")
    high = F.col("high_price")
    bars = get_daily_bars(prices, "low_price", "high_price").filter(
        (low > 0) & (low <= high)
    )
    # Explode each bar into the few dates it covers to turn the as-of join into an equi-join.
    last_valid_date = F.least(
        F.date_add("bar_date", MAX_BAR_AGE_DAYS),
        F.date_sub(F.lead("bar_date").over(symbol_window()), 1),
    )
    daily_ranges = bars.withColumn("last_day", last_valid_date).select(
        *bars.columns, F.explode(F.sequence("bar_date", "last_day")).alias("trade_date")
    )
    in_range = F.col("trade_price").between(
        low * (1 - RANGE_TOLERANCE), high * (1 + RANGE_TOLERANCE)
    )
    trade_prices = trades.select("trade_id", *HOLDING_KEY, "trade_date", "trade_price")
    return lookup_join(trade_prices, daily_ranges, ["symbol", "trade_date"]).filter(
        ~in_range
    )
