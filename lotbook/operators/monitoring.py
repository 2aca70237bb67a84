"""Transformations for the streaming jobs: edit monitoring, and price checks and valuations from incoming bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.flags import first_true_flag
from lotbook.functions.numbers import finite_or_null, coalesce_zero, cast_shares
from lotbook.operators.bars import previous_bar_value, symbol_window
from lotbook.operators.edits import INSERT, normalize_edits
from lotbook.operators.keyed import lookup_join, all_not_null
from lotbook.operators.tidy import normalize_feed, normalize_ledger
from lotbook.operators.trades import get_share_movements, with_trade_date_and_price
from lotbook.schemas import BAR_KEY, STORED_DECIMAL

LATE_AFTER_SECONDS = 3600
PRICE_LIMIT = 10 ** (STORED_DECIMAL.precision - STORED_DECIMAL.scale)
# Alert when the ratio of a close to the previous close is outside these bounds.
ALERT_BELOW, ALERT_ABOVE = 0.95, 1.05
# Flag a trade as suspect when the ratio of its price to the day's mid price is outside these bounds.
SUSPECT_BELOW, SUSPECT_ABOVE = 0.8, 1.25

# Sort orders for selecting the latest quote per symbol and the latest delivery per symbol and day.
QUOTE_ORDER = ["bar_date", "fetched_at", "source_id"]
DELIVERY_ORDER = ["fetched_at", "delivery_id"]


def compute_edit_delays(edits: DataFrame) -> DataFrame:
    """Return each edit's kind, shares, event-time ``hour_start`` and arrival ``delay`` in whole seconds."""
    # Subtract the NTZ timestamps directly and rebuild the hour from parts to avoid session time zone DST shifts.
    delay = F.floor(
        (F.col("received_at") - F.col("edited_at")).cast("decimal(20,6)")
    ).cast("long")
    timestamp_parts = [
        extract("edited_at") for extract in (F.year, F.month, F.day, F.hour)
    ]
    hour_start = F.make_timestamp_ntz(*timestamp_parts, F.lit(0), F.lit(0)).alias(
        "hour_start"
    )
    return normalize_edits(edits).select(
        "edit_id", hour_start, "edit_kind", delay.alias("delay"), "shares"
    )


def aggregate_hourly_activity(delays: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``compute_edit_delays`` output by hour and edit kind, with late-arrival metrics."""
    return delays.groupBy("hour_start", "edit_kind").agg(
        F.count("*").alias("edits"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_edits"),
        F.max("delay").alias("max_delay"),
        cast_shares(coalesce_zero(F.sum("shares"))).alias("shares"),
    )


def get_valid_quotes(
    bars: DataFrame, fetched_at: Column, source_id_column: str
) -> DataFrame:
    """Convert stored or incoming bars with a valid key and price to a common quote schema."""
    price = F.col("adj_close")
    return bars.filter(
        all_not_null(*BAR_KEY) & (price > 0) & (price < PRICE_LIMIT)
    ).select(
        *BAR_KEY,
        fetched_at.cast("timestamp_ntz").alias("fetched_at"),
        F.col(source_id_column).alias("source_id"),
        price.cast("double").alias("price"),
    )


def compute_account_values(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each account's market value from ``quotes``, with the date of the oldest quote used."""
    return (
        lookup_join(holdings, quotes, ["symbol"], "left")
        .groupBy("account")
        .agg(
            F.count("*").alias("holdings"),
            F.count_if(~all_not_null("price")).alias("unpriced"),
            coalesce_zero(F.sum(F.col("shares") * F.col("price"))).alias(
                "market_value"
            ),
            F.min("bar_date").alias("oldest_price_date"),
        )
    )


def has_close() -> Column:
    """Return a predicate that is true for bars with a finite, positive close."""
    return F.coalesce(finite_or_null(F.col("close_price")) > 0, F.lit(False))


def find_adjacent_periods(changed: DataFrame, with_closes: DataFrame) -> DataFrame:
    """Return the ``changed`` periods (symbol, bar_date) and their previous and next periods in ``with_closes``."""
    periods = changed.withColumn("is_changed", F.lit(True)).union(
        with_closes.withColumn("is_changed", F.lit(False))
    )
    close_date = F.when(~F.col("is_changed"), F.col("bar_date"))

    def nearest_close_date(order: Column) -> Column:
        return F.last(close_date, ignorenulls=True).over(
            Window.partitionBy("symbol").orderBy(order, F.desc("is_changed"))
        )

    with_adjacent = periods.withColumn(
        "around",
        F.array(
            nearest_close_date(F.asc("bar_date")),
            "bar_date",
            nearest_close_date(F.desc("bar_date")),
        ),
    )
    return (
        with_adjacent.filter("is_changed")
        .select("symbol", F.explode("around").alias("bar_date"))
        .dropna()
        .distinct()
    )


def find_affected_bars(closes: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the keys of bars whose alerts need recomputing: each ``changed`` bar through the next valid close."""
    changes = changed.select(*BAR_KEY, F.col("bar_date").alias("changed_on"))
    joined = closes.join(changes.hint("merge"), BAR_KEY, "left")
    preceding_window = symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    last_change_date = F.max("changed_on").over(symbol_window())
    previous_close_date = F.max(F.when(has_close(), F.col("bar_date"))).over(
        preceding_window
    )
    is_affected = last_change_date >= F.coalesce(previous_close_date, last_change_date)
    return (
        joined.withColumn("is_affected", is_affected)
        .filter("is_affected")
        .select(*BAR_KEY)
    )


def detect_price_alerts(closes: DataFrame) -> DataFrame:
    """Detect close-to-close moves beyond the alert thresholds. Expects one close per symbol and day."""
    close = F.col("close_price")
    ratio = F.col("ratio")
    price_moves = closes.filter(has_close()).select(
        *BAR_KEY,
        previous_bar_value("bar_date").alias("previous_date"),
        (close / previous_bar_value(close)).alias("ratio"),
    )
    direction = first_true_flag(
        {"up": ratio > ALERT_ABOVE, "down": ratio < ALERT_BELOW}
    )
    return price_moves.withColumn("direction", direction).filter(
        all_not_null("direction")
    )


def get_inserted_trades(edits: DataFrame) -> DataFrame:
    """Return the symbol, date and price of each purchase or sale inserted by an edit."""
    inserted = get_share_movements(
        normalize_ledger(normalize_edits(edits).filter(F.col("edit_kind") == INSERT))
    )
    return (
        with_trade_date_and_price(inserted)
        .select(
            "edit_id",
            "trade_id",
            "symbol",
            F.col("trade_date").alias("bar_date"),
            "trade_price",
        )
        .filter(all_not_null(*BAR_KEY, "trade_price"))
    )


def compute_mid_prices(feed: DataFrame) -> DataFrame:
    """Compute the mid price (``middle``) of each feed bar with a valid low-high range."""
    low = finite_or_null(F.col("low_price"))
    high = finite_or_null(F.col("high_price"))
    valid_bars = normalize_feed(feed).filter((low > 0) & (low <= high))
    return valid_bars.select(
        "delivery_id", *BAR_KEY, ((low + high) / 2).alias("middle")
    )


def check_trade_prices(trades: DataFrame, mid_prices: DataFrame) -> DataFrame:
    """Check each inserted trade's price against the mid price of every feed bar for its symbol and date."""
    ratio = F.col("trade_price") / F.col("middle")
    return lookup_join(trades, mid_prices, BAR_KEY).select(
        "edit_id",
        "delivery_id",
        "trade_id",
        *BAR_KEY,
        ratio.alias("ratio"),
        (~ratio.between(SUSPECT_BELOW, SUSPECT_ABOVE)).alias("suspect"),
    )
