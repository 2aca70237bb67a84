"""Look up the benchmark index level by date.

A benchmark series has one row per date with a bar, regardless of the size of the price table: at most
37,000 rows for a century. It is therefore always broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.search import search_sorted_right
from lotbook.functions.text import matches_name_sql
from lotbook.operators.bars import RECENCY_ORDER, get_daily_bars, get_positive_bars
from lotbook.operators.keyed import last_per_key
from lotbook.schemas import STORED_DECIMAL


def is_benchmark(benchmark: str) -> Column:
    """Return a predicate that matches the benchmark's rows in the price table."""
    return F.expr(matches_name_sql("stored_symbol", benchmark))


def get_benchmark_series(prices: DataFrame, benchmark: str) -> DataFrame:
    """Return the benchmark's daily adjusted closes, including nulls and zeros."""
    return get_daily_bars(prices.filter(is_benchmark(benchmark)), "adj_close")


def get_positive_benchmark_series(prices: DataFrame, benchmark: str) -> DataFrame:
    """Return the benchmark's daily adjusted closes, keeping only positive values."""
    return get_positive_bars(prices.filter(is_benchmark(benchmark)), "adj_close")


def get_valuation_bars(prices: DataFrame, benchmark: str) -> DataFrame:
    """Return the bars needed to value a ledger: each symbol's latest bar and the benchmark's daily bars."""
    benchmark_date = F.when(is_benchmark(benchmark), F.col("bar_date")).alias("_day")
    closes = prices.select(
        "symbol", "stored_symbol", *RECENCY_ORDER, "adj_close", benchmark_date
    )
    return last_per_key(closes, ["symbol", "_day"], RECENCY_ORDER).drop("_day")


def get_final_benchmark_level(prices: DataFrame, benchmark: str) -> DataFrame:
    """Return one row with the latest date in ``prices`` and the benchmark level on it as ``benchmark_now``.

    The level is null if the benchmark has no bar on that date.
    """
    latest_date = prices.agg(F.max("bar_date").alias("bar_date"))
    return with_benchmark_level(
        latest_date, get_benchmark_series(prices, benchmark), benchmark_now="bar_date"
    )


def with_benchmark_level(df: DataFrame, series: DataFrame, **days: str) -> DataFrame:
    """For each ``name=date_column``, add the benchmark level on that exact date, or null if there is no bar."""
    for name, date_column in days.items():
        levels = series.select(
            F.col("bar_date").alias("_day"), F.col("adj_close").alias(name)
        )
        df = df.join(
            F.broadcast(levels), F.col(date_column) == F.col("_day"), "left"
        ).drop("_day")
    return df


@dataclass(frozen=True)
class Timeline:
    """A series stored as literal arrays of epoch ``days`` and ``levels``, searchable from any query plan."""

    days: Column
    levels: Column
    length: int

    @classmethod
    def of(cls, series: DataFrame) -> "Timeline":
        """Build a timeline by collecting the series once."""
        bars = F.sort_array(
            F.collect_list(F.struct(F.unix_date("bar_date").alias("day"), "adj_close"))
        )
        days, levels, length = series.agg(
            F.to_json(bars["day"]), F.to_json(bars["adj_close"]), F.count("*")
        ).first()
        level_type = f"array<{STORED_DECIMAL.simpleString()}>"
        return cls(
            F.from_json(F.lit(days), "array<int>"),
            F.from_json(F.lit(levels), level_type),
            length,
        )

    def bars_through(self, date_column: Column | str) -> Column:
        """Return the number of bars on or before the given date."""
        return search_sorted_right(self.days, F.unix_date(date_column), self.length)

    def day(self, index: Column) -> Column:
        """Return the date at a zero-based index."""
        return F.date_from_unix_date(F.get(self.days, index))

    def level(self, index: Column | int) -> Column:
        """Return the level at a zero-based index, or null if it is out of bounds."""
        return F.get(self.levels, index)


def with_benchmark_level_asof(
    df: DataFrame, timeline: Timeline, **days: str
) -> DataFrame:
    """For each ``name=date_column``, add the latest level on or before that date, or null if there is none."""
    return df.withColumns(
        {
            name: timeline.level(timeline.bars_through(date_column) - 1)
            for name, date_column in days.items()
        }
    )
