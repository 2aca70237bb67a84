"""Evaluate the timing of sales against the closing prices in their holding periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import round_to_cents, from_ticks, to_ticks
from lotbook.functions.search import search_sorted_right
from lotbook.operators.bars import get_positive_bars
from lotbook.operators.keyed import lookup_join


def _collect_close_arrays(prices: DataFrame) -> DataFrame:
    """Collect each symbol's bars into ``days`` and ``closes`` arrays sorted by date."""
    bar = F.struct(
        F.col("bar_date").alias("day"), to_ticks(F.col("close_price")).alias("close")
    )
    history = F.sort_array(F.collect_list(bar))
    bars = get_positive_bars(prices, "close_price")
    return bars.groupBy("symbol").agg(
        history["day"].alias("days"), history["close"].alias("closes")
    )


def _count_bars_through(end_date: Column) -> Column:
    return search_sorted_right(F.col("days"), end_date)


def sale_timing(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the best and worst close in each sale's holding period, and the gain missed against the best.

    A range join to daily bars would multiply the row count by hundreds. Instead, each sale joins once
    to its symbol's array of closes, whose size is bounded by the number of dates, and slices it.
    """
    offset = F.col("skipped")
    bar_count = F.col("bars")
    periods = (
        lookup_join(
            trades.filter("is_sale"), _collect_close_arrays(prices), ["symbol"], "left"
        )
        .withColumn("skipped", _count_bars_through(F.date_sub("purchase_date", 1)))
        .withColumn(
            "bars",
            F.greatest(_count_bars_through(F.col("sell_date")) - offset, F.lit(0)),
        )
        .withColumn(
            "period", F.when(bar_count > 0, F.slice("closes", offset + 1, bar_count))
        )
        .withColumn("best", F.array_max("period"))
    )
    best_close = from_ticks(F.col("best"))
    return periods.select(
        "trade_id",
        bar_count.cast("long"),
        best_close.alias("best_close"),
        from_ticks(F.array_min("period")).alias("worst_close"),
        F.element_at(
            "days", offset + F.array_position("period", F.col("best")).cast("int")
        ).alias("best_date"),
        round_to_cents(F.col("shares") * (best_close - F.col("sell_price"))).alias(
            "missed_gain"
        ),
    )
