"""Data quality checks for invalid and missing price bars, and the holdings and trades that they affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.flags import all_true_flags, first_true_flag
from lotbook.functions.numbers import coalesce_zero
from lotbook.operators.bars import last_loaded_values, previous_bar_value
from lotbook.operators.benchmark import Timeline, get_benchmark_series
from lotbook.operators.keyed import lookup_join, all_not_null
from lotbook.operators.lots import get_valued_holdings
from lotbook.operators.trades import when_purchase, when_sale, get_share_movements
from lotbook.schemas import BAR_KEY, BAR_VALUES, HOLDING_KEY, PRICE_COLUMNS
from lotbook.sources.scratch import materialize


def find_invalid_bars(prices: DataFrame) -> DataFrame:
    """Return one row per loaded bar and failed check, with the check's name in ``fault``."""
    # Duplicate keys are rare. Materializing them lets Spark see that this side is small and avoid reshuffling the bars.
    latest_duplicates = materialize(
        prices.filter(all_not_null(*BAR_KEY))
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("loads"),
            F.max("prices_id").alias("final_id"),
            *last_loaded_values(*BAR_VALUES),
        )
        .filter(F.col("loads") > 1)
        .select(*BAR_KEY, "final_id", F.struct(*BAR_VALUES).alias("final_values"))
    )
    is_superseded = F.col("prices_id") < F.col("final_id")
    matches_latest = F.struct(*BAR_VALUES) == F.col("final_values")
    checks = {
        "missing_key": ~all_not_null(*BAR_KEY),
        "missing_price": ~all_not_null(*PRICE_COLUMNS),
        "nonpositive_price": F.least(*PRICE_COLUMNS) <= 0,
        "bad_range": (
            F.col("low_price") > F.least("open_price", "close_price", "high_price")
        )
        | (F.col("high_price") < F.greatest("open_price", "close_price")),
        "negative_volume": F.col("volume") < 0,
        "repeated": is_superseded & matches_latest,
        "contradicted": is_superseded & ~matches_latest,
    }
    joined = lookup_join(prices, latest_duplicates, BAR_KEY, "left")
    return joined.select("prices_id", F.explode(all_true_flags(checks)).alias("fault"))


def price_gaps(prices: DataFrame, benchmark: str) -> DataFrame:
    """Find ranges of benchmark trading days that are missing between a symbol's consecutive bars."""
    trading_days = Timeline.of(get_benchmark_series(prices, benchmark))
    start_index = F.col("first")
    end_index = F.col("end")
    return (
        prices.filter(all_not_null(*BAR_KEY))
        .select(*BAR_KEY)
        .distinct()
        .withColumn("previous_date", previous_bar_value("bar_date"))
        .filter(F.datediff("bar_date", "previous_date") > 1)
        .withColumn("first", trading_days.bars_through("previous_date"))
        .withColumn("end", trading_days.bars_through(F.date_sub("bar_date", 1)))
        .filter(end_index > start_index)
        .select(
            "symbol",
            trading_days.day(start_index).alias("gap_start"),
            trading_days.day(end_index - 1).alias("gap_end"),
            (end_index - start_index).cast("long").alias("missing_days"),
        )
    )


def find_unpriced_holdings(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Find open holdings with no bars, or whose latest price is null, non-positive or stale."""
    days_behind = F.datediff(prices.agg(F.max("bar_date")).scalar(), "bar_date")
    checks = {
        "no_bars": ~all_not_null("has_bars"),
        "no_price": coalesce_zero("adj_close") <= 0,
        "stale": ~all_not_null("bar_date") | (days_behind > 0),
    }
    return (
        get_valued_holdings(ledger, prices)
        .select(
            *HOLDING_KEY,
            "shares",
            first_true_flag(checks).alias("problem"),
            F.col("bar_date").alias("last_bar_date"),
            days_behind.alias("days_behind"),
        )
        .filter(all_not_null("problem"))
    )


def find_missing_benchmark_days(
    ledger: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Find trade dates with a missing or invalid benchmark level, and count the affected trades."""
    lookup_dates = {
        "purchases": when_purchase("purchase_date"),
        "sales_bought": when_sale("purchase_date"),
        "sales_sold": when_sale("sell_date"),
    }
    trade_counts = (
        get_share_movements(ledger)
        .select(
            F.posexplode(F.array(*lookup_dates.values())).alias("need", "trade_date")
        )
        .filter(all_not_null("trade_date"))
        .groupBy("trade_date")
        .agg(
            *[
                F.count_if(F.col("need") == index).alias(name)
                for index, name in enumerate(lookup_dates)
            ]
        )
    )
    series = F.broadcast(get_benchmark_series(prices, benchmark))
    reason = first_true_flag(
        {
            "no_bar": ~all_not_null("bar_date"),
            "no_price": coalesce_zero("adj_close") <= 0,
        }
    )
    return (
        trade_counts.join(series, F.col("trade_date") == F.col("bar_date"), "left")
        .select("trade_date", reason.alias("reason"), *lookup_dates)
        .filter(all_not_null("reason"))
    )
