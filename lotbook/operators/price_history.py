"""Plan price history fetches from the vendor and detect restatements of stored bars."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.cells import mixed_format_day
from lotbook.functions.numbers import finite_or_null
from lotbook.functions.text import canonicalize, canonical_literal, trim_to_null
from lotbook.operators.bars import get_positive_bars
from lotbook.operators.keyed import last_per_key, lookup_join, all_not_null
from lotbook.operators.tidy import normalize_feed
from lotbook.schemas import BAR_KEY, PRICE_COLUMNS

# Maps warehouse column names to the vendor's headers, which the raw layer uses.
VENDOR_HEADERS = {
    "bar_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

# Absolute and relative tolerance. Differences between fetched and stored prices within their sum are treated as noise.
RESTATEMENT_TOLERANCE = 0.0001


def to_vendor_headers(bars: DataFrame) -> DataFrame:
    """Rename warehouse columns to the vendor's headers."""
    return bars.withColumnsRenamed(VENDOR_HEADERS)


def from_vendor_headers(bars: DataFrame) -> DataFrame:
    """Rename the vendor's headers to warehouse column names."""
    return bars.withColumnsRenamed(
        {header: name for name, header in VENDOR_HEADERS.items()}
    )


def _aggregate_first_purchases(trades: DataFrame) -> DataFrame:
    first_purchases = trades.groupBy("symbol").agg(
        F.min("purchase_date").alias("first_purchase_date")
    )
    return first_purchases.filter(all_not_null("symbol", "first_purchase_date"))


def get_first_purchases(raw_trades: DataFrame) -> DataFrame:
    """Return each symbol's earliest parseable purchase date in the raw trades, including otherwise invalid rows."""
    purchase_date = mixed_format_day(trim_to_null("purchase_date")).alias(
        "purchase_date"
    )
    return _aggregate_first_purchases(
        raw_trades.select(canonicalize("symbol").alias("symbol"), purchase_date)
    )


def _in_date_range(start: Column, end: date | None) -> Column:
    on_or_after_start = F.col("bar_date") >= start
    return (
        on_or_after_start
        if end is None
        else on_or_after_start & (F.col("bar_date") < end)
    )


def get_traded_symbol_history(
    price_feed: DataFrame, first_purchases: DataFrame, end: date | None = None
) -> DataFrame:
    """Return feed bars for each symbol in ``first_purchases``, from its first purchase date to ``end`` (exclusive)."""
    bars = lookup_join(normalize_feed(price_feed), first_purchases, ["symbol"])
    return bars.filter(_in_date_range(F.col("first_purchase_date"), end)).select(
        *price_feed.columns
    )


def get_benchmark_history(
    index_feed: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Return index feed bars from ``start`` (inclusive) to ``end`` (exclusive)."""
    return index_feed.filter(_in_date_range(F.lit(start), end))


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns(
        {name: finite_or_null(F.col(name)) for name in PRICE_COLUMNS}
    )


def union_feeds(
    price_feed: DataFrame, index_feed: DataFrame, benchmark: str
) -> DataFrame:
    """Union the price feed bars that have a symbol with the index feed bars, which get the benchmark symbol."""
    symbol_bars = normalize_feed(price_feed).withColumn("from_index_feed", F.lit(False))
    index_bars = index_feed.withColumns(
        {"symbol": canonical_literal(benchmark), "from_index_feed": F.lit(True)}
    )
    return nullify_non_finite_prices(
        symbol_bars.unionByName(index_bars, allowMissingColumns=True)
    )


def build_fetch_plan(
    ledger: DataFrame,
    prices: DataFrame,
    benchmark: str,
    benchmark_start: date,
    end_date: date,
) -> DataFrame:
    """Return the inclusive date ranges still to fetch per symbol, labeled ``full``, ``backfill`` or ``append``."""
    single_row = ledger.sparkSession.range(1, numPartitions=1)
    benchmark_row = single_row.select(
        canonical_literal(benchmark), F.lit(benchmark_start)
    )
    start_dates = _aggregate_first_purchases(
        ledger.select("symbol", "purchase_date").union(benchmark_row)
    )
    start = F.col("first_purchase_date")
    end = F.lit(end_date)

    stored_ranges = (
        lookup_join(prices.select(*BAR_KEY), start_dates, ["symbol"])
        .filter(F.col("bar_date").between(start, end))
        .groupBy("symbol")
        .agg(
            F.min("bar_date").alias("first_stored"),
            F.max("bar_date").alias("last_stored"),
        )
    )
    fetch_ranges = {
        "full": (F.when(F.col("first_stored").isNull(), start), end),
        "backfill": (start, F.date_sub("first_stored", 1)),
        "append": (F.date_add("last_stored", 1), end),
    }
    requests = [
        F.struct(
            F.lit(kind).alias("kind"),
            from_date.alias("from_date"),
            to_date.alias("to_date"),
        )
        for kind, (from_date, to_date) in fetch_ranges.items()
    ]
    plan = start_dates.join(stored_ranges, "symbol", "left").select(
        "symbol", F.inline(F.array(*requests))
    )
    return plan.filter(F.col("from_date") <= F.col("to_date"))


def detect_restatements(prices: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Find symbols whose latest fetched adjusted closes differ from the stored ones beyond the tolerance."""
    feed_bars = normalize_feed(price_feed).withColumn(
        "fetched", finite_or_null(F.col("adj_close"))
    )
    latest_deliveries = last_per_key(feed_bars, BAR_KEY, ["fetched_at", "delivery_id"])
    fetched_closes = latest_deliveries.filter(F.col("fetched") > 0).select(
        *BAR_KEY, "fetched"
    )

    stored_close = F.col("adj_close").cast("double")
    is_restated = (
        F.abs(F.col("fetched") - stored_close)
        > RESTATEMENT_TOLERANCE + RESTATEMENT_TOLERANCE * stored_close
    )
    restated_date = F.when(is_restated, F.col("bar_date"))
    return (
        get_positive_bars(prices, "adj_close")
        .join(fetched_closes, BAR_KEY)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("shared_days"),
            F.count(restated_date).alias("restated_days"),
            F.min(restated_date).alias("first_restated"),
            F.max(restated_date).alias("last_restated"),
            F.min_by(F.col("fetched") / stored_close, restated_date).alias(
                "first_ratio"
            ),
        )
        .filter(F.col("restated_days") > 0)
    )
