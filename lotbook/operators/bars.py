"""Deduplicate loaded prices to one bar per symbol and day.

After ``get_daily_bars``, a symbol has at most one row per date, however often it was loaded. This
bounds the size of per-symbol windows and arrays in downstream operators.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotbook.functions.numbers import coalesce_zero, price_ratio
from lotbook.functions.text import canonical_literal
from lotbook.operators.keyed import last_per_key, lookup_join, all_not_null
from lotbook.operators.running import after, apply_running_windows, total
from lotbook.schemas import BAR_KEY

# Sort order that places a symbol's latest bar last.
RECENCY_ORDER = ["bar_date", "prices_id"]


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by bar date."""
    return Window.partitionBy("symbol").orderBy("bar_date")


def previous_bar_value(column: Column | str) -> Column:
    """Return the column's value on the symbol's previous daily bar."""
    return F.lag(column).over(symbol_window())


def last_loaded_values(*columns: str) -> list[Column]:
    """Return aggregates that take each column from the row with the highest ``prices_id``, even if null."""
    return [F.max_by(column, "prices_id").alias(column) for column in columns]


def filter_traded_bars(
    prices: DataFrame, ledger: DataFrame, benchmark: str
) -> DataFrame:
    """Filter ``prices`` to the ledger's symbols and the benchmark."""
    benchmark_row = ledger.sparkSession.range(1, numPartitions=1).select(
        canonical_literal(benchmark)
    )
    return lookup_join(
        prices,
        ledger.select("symbol").union(benchmark_row).distinct(),
        ["symbol"],
        "left_semi",
    )


def with_placeholder_bars(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Append a null-symbol bar for each date in ``prices``, so the subset ``bars`` keeps the same maximum date."""
    return bars.unionByName(
        prices.select("bar_date").distinct(), allowMissingColumns=True
    )


def get_daily_bars(prices: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the most recently loaded bar for each symbol and day."""
    return (
        prices.filter(all_not_null(*BAR_KEY))
        .groupBy(*BAR_KEY)
        .agg(*last_loaded_values(*columns))
    )


def get_positive_bars(prices: DataFrame, column: str) -> DataFrame:
    """Return daily bars whose price ``column`` is positive, without falling back to earlier loads."""
    return get_daily_bars(prices, column).filter(F.col(column) > 0)


def compute_bar_returns(prices: DataFrame) -> DataFrame:
    """Compute ``daily_return`` since ``previous_date`` for bars with a positive ``adj_close``."""
    return get_positive_bars(prices, "adj_close").withColumns(
        {
            "previous_date": previous_bar_value("bar_date"),
            "daily_return": price_ratio(
                F.col("adj_close"), previous_bar_value("adj_close")
            )
            - 1,
        }
    )


def get_latest_bars(prices: DataFrame) -> DataFrame:
    """Return the date and adjusted close of each symbol's latest bar, even if they are null."""
    symbol_bars = prices.filter(all_not_null("symbol")).select(
        "symbol", *RECENCY_ORDER, "adj_close"
    )
    return last_per_key(symbol_bars, ["symbol"], RECENCY_ORDER).drop("prices_id")


def rank_by_recency(prices: DataFrame) -> DataFrame:
    """Rank every loaded bar by ``recency`` within its symbol: 1 for the latest, null dates last."""
    symbol_bars = prices.filter(all_not_null("symbol")).select(
        "prices_id", *BAR_KEY, "adj_close"
    )
    bars_with_counts = apply_running_windows(
        symbol_bars, ["symbol"], after(RECENCY_ORDER, later=total(F.lit(1)))
    )
    return bars_with_counts.select(
        *symbol_bars.columns, (coalesce_zero("later") + 1).alias("recency")
    )
