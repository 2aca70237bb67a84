"""Per-symbol price history statistics."""

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.dates import TRADING_DAYS_PER_YEAR
from lotbook.functions.numbers import (
    TICKS_PER_UNIT,
    from_ticks,
    price_ratio,
    to_ticks,
    zero_if_negligible,
)
from lotbook.operators.bars import (
    compute_bar_returns,
    get_daily_bars,
    get_positive_bars,
    symbol_window,
)
from lotbook.operators.benchmark import (
    is_benchmark,
    get_positive_benchmark_series,
    with_benchmark_level,
)
from lotbook.operators.keyed import all_not_null, top_n_per_key
from lotbook.schemas import BAR_KEY, BAR_VALUES

MOVING_AVERAGE_WINDOWS = (50, 200)
VOLATILITY_WINDOW = 21
RANGE_WEEKS = 52
# Minimum number of paired returns for a meaningful beta or correlation.
MIN_PAIRS = 20


def compute_daily_returns(prices: DataFrame, benchmark: str) -> DataFrame:
    """Compute each bar's daily return and cumulative growth, alongside the benchmark's over the same dates."""
    bars = compute_bar_returns(prices).withColumns(
        {
            "first_date": F.first("bar_date").over(symbol_window()),
            "first_close": F.first("adj_close").over(symbol_window()),
        }
    )
    benchmark_series = get_positive_benchmark_series(prices, benchmark)
    with_levels = with_benchmark_level(
        bars,
        benchmark_series,
        level="bar_date",
        before="previous_date",
        at_first="first_date",
    )
    return with_levels.select(
        *BAR_KEY,
        "previous_date",
        "daily_return",
        price_ratio(F.col("adj_close"), F.col("first_close")).alias("growth"),
        (price_ratio(F.col("level"), F.col("before")) - 1).alias("benchmark_return"),
        price_ratio(F.col("level"), F.col("at_first")).alias("benchmark_growth"),
    )


def aggregate_monthly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate daily bars into one bar per symbol and month, ignoring nulls in each column."""

    def date_if_not_null(column: str) -> Column:
        return F.when(all_not_null(column), F.col("bar_date"))

    return (
        get_daily_bars(prices, *BAR_VALUES)
        .groupBy("symbol", F.trunc("bar_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", date_if_not_null("close_price")).alias(
                "close_price"
            ),
            F.max_by("adj_close", date_if_not_null("adj_close")).alias("adj_close"),
            F.sum("volume").alias("volume"),
        )
    )


def compute_rolling_statistics(prices: DataFrame) -> DataFrame:
    """Compute moving averages, trailing high and low, and annualized volatility for each bar."""
    history_window = Window.partitionBy("symbol").orderBy("day")
    trailing_window = history_window.rangeBetween(-7 * RANGE_WEEKS, 0)
    bars = (
        get_positive_bars(prices, "adj_close")
        .select(
            *BAR_KEY,
            F.unix_date("bar_date").alias("day"),
            to_ticks(F.col("adj_close")).alias("ticks"),
        )
        .withColumns(
            {
                "place": F.row_number().over(history_window),
                "ticks_so_far": F.sum("ticks").over(
                    history_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "daily_return": F.col("ticks") / F.lag("ticks").over(history_window)
                - 1,
            }
        )
    )

    def moving_average(window_size: int) -> Column:
        # Subtract exact cumulative sums; a sliding frame would re-sum all its rows for each bar.
        window_ticks = F.col("ticks_so_far") - F.lag(
            "ticks_so_far", window_size, 0
        ).over(history_window)
        return F.when(
            F.col("place") >= window_size, window_ticks / (window_size * TICKS_PER_UNIT)
        )

    return_stddev = F.stddev_samp("daily_return").over(
        history_window.rowsBetween(1 - VOLATILITY_WINDOW, 0)
    )
    volatility = zero_if_negligible(F.col("spread") * sqrt(TRADING_DAYS_PER_YEAR))
    statistics = bars.select(
        *BAR_KEY,
        *[
            moving_average(window_size).alias(f"average_{window_size}")
            for window_size in MOVING_AVERAGE_WINDOWS
        ],
        from_ticks(F.max("ticks").over(trailing_window)).alias(f"high_{RANGE_WEEKS}w"),
        from_ticks(F.min("ticks").over(trailing_window)).alias(f"low_{RANGE_WEEKS}w"),
        F.when(F.col("place") > VOLATILITY_WINDOW, return_stddev).alias("spread"),
    )
    return statistics.withColumn(f"volatility_{VOLATILITY_WINDOW}", volatility).drop(
        "spread"
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates.

    Each close at or above the running peak starts a new episode and marks the recovery from the previous one.
    """
    bar = F.struct("adj_close", "bar_date")
    episodes = (
        get_positive_bars(prices, "adj_close")
        .withColumn("peak", F.max(bar).over(symbol_window()))
        .groupBy("symbol", "peak")
        .agg(F.min(bar).alias("trough"))
        .withColumn(
            "recovered",
            F.lead("peak.bar_date").over(
                Window.partitionBy("symbol").orderBy("peak.bar_date")
            ),
        )
    )
    trough = F.col("trough.adj_close")
    peak = F.col("peak.adj_close")
    # The cast gives the quotient 25 decimal places, enough to distinguish any two ratios of stored prices.
    trough_ratio = trough.cast("decimal(20,12)") / peak
    max_drawdowns = top_n_per_key(
        episodes, ["symbol"], [trough_ratio, "trough.bar_date"], 1, "place"
    )
    date_columns = {
        "peak_date": "peak.bar_date",
        "trough_date": "trough.bar_date",
        "recovery_date": "recovered",
    }
    return max_drawdowns.select(
        "symbol",
        (1 - price_ratio(trough, peak)).alias("drawdown"),
        *[
            F.when(trough < peak, F.col(source)).alias(name)
            for name, source in date_columns.items()
        ],
    )


def compute_benchmark_returns(prices: DataFrame, benchmark: str) -> DataFrame:
    """Compute ``benchmark_return`` between consecutive benchmark bars, with at most one row per calendar day."""
    returns = compute_bar_returns(prices.filter(is_benchmark(benchmark))).filter(
        all_not_null("previous_date")
    )
    return returns.select(
        "bar_date", "previous_date", F.col("daily_return").alias("benchmark_return")
    )


def fit_benchmark_regressions(prices: DataFrame, benchmark: str) -> DataFrame:
    """Regress each non-benchmark symbol on the benchmark, pairing returns with the same start and end dates.

    The output includes beta, alpha, correlation, tracking error, residual variance (``own_variance``)
    and mean absolute log return (``mean_move``).
    """
    symbol_return = F.col("daily_return")
    market_return = F.col("benchmark_return")
    paired_returns = compute_bar_returns(prices.filter(~is_benchmark(benchmark))).join(
        F.broadcast(compute_benchmark_returns(prices, benchmark)),
        ["bar_date", "previous_date"],
    )

    def variance_unless_constant(returns: Column) -> Column:
        return F.when(F.min(returns) < F.max(returns), F.var_samp(returns))

    covariance = F.covar_samp(symbol_return, market_return)
    market_variance = variance_unless_constant(market_return)
    beta = F.try_divide(covariance, market_variance)
    metrics = {
        "beta": beta,
        "alpha": (F.avg(symbol_return) - beta * F.avg(market_return))
        * TRADING_DAYS_PER_YEAR,
        "correlation": F.try_divide(
            covariance,
            F.sqrt(variance_unless_constant(symbol_return) * market_variance),
        ),
        "tracking_error": F.stddev_samp(symbol_return - market_return)
        * sqrt(TRADING_DAYS_PER_YEAR),
    }
    regressions = paired_returns.groupBy("symbol").agg(
        F.count("*").alias("pairs"),
        *[zero_if_negligible(value).alias(name) for name, value in metrics.items()],
        (F.var_samp(symbol_return) - beta * covariance).alias("own_variance"),
        F.avg(F.abs(F.log1p(symbol_return))).alias("mean_move"),
    )
    return regressions.filter(F.col("pairs") >= MIN_PAIRS)
