"""Per-account rates of return, adjusted for external cash flows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.dates import DAYS_PER_YEAR
from lotbook.functions.numbers import coalesce_zero, price_ratio
from lotbook.operators.benchmark import (
    Timeline,
    get_positive_benchmark_series,
    with_benchmark_level_asof,
)
from lotbook.operators.trades import external_flow
from lotbook.operators.valuation import compute_closing_values, compute_month_end_values

# Months with less invested capital than this are excluded because their returns are not meaningful.
MIN_CAPITAL = 100

# Search interval for the annual growth factor. A root counts as bracketed only if the compounded flows
# are below the closing value at the lower bound and above it at the upper, by more than BRACKET_MARGIN.
GROWTH_BOUNDS = (0.01, 100.0)
BRACKET_MARGIN = 0.01
BISECTION_ITERATIONS = 50


def time_weighted_returns(
    trades: DataFrame, prices: DataFrame, benchmark: str, end_date: date
) -> DataFrame:
    """Chain monthly modified Dietz returns into annual growth per account, alongside benchmark growth."""
    flow = external_flow()
    month_end = F.last_day("trade_date")
    days_invested = F.datediff(month_end, "trade_date").cast("byte")
    flows = trades.groupBy("account", month_end.alias("month_end")).agg(
        F.sum(flow).cast("decimal(32,8)").alias("flow"),
        F.sum(flow * days_invested).cast("decimal(32,8)").alias("flow_days"),
    )
    month_window = Window.partitionBy("account").orderBy("month_end")
    monthly_values = (
        compute_month_end_values(trades, prices, end_date)
        .join(flows, ["account", "month_end"], "left")
        .withColumn("opening_value", F.lag("market_value").over(month_window))
        .withColumn("month_before", F.lag("month_end").over(month_window))
    )
    # Keep capital multiplied by the days in the month so that the threshold comparison is exact.
    days_in_month = F.day("month_end").cast("byte")
    opening_value = F.col("opening_value")
    capital_days = opening_value * days_in_month + coalesce_zero("flow_days")
    eligible_months = monthly_values.filter(
        (opening_value >= MIN_CAPITAL) & (capital_days >= days_in_month * MIN_CAPITAL)
    )

    gain = (F.col("market_value") - opening_value - coalesce_zero("flow")).cast(
        "double"
    )
    timeline = Timeline.of(get_positive_benchmark_series(prices, benchmark))
    benchmark_factor = F.coalesce(
        price_ratio(F.col("level"), F.col("level_before")), F.lit(1.0)
    )
    return (
        with_benchmark_level_asof(
            eligible_months, timeline, level="month_end", level_before="month_before"
        )
        .groupBy("account", F.year("month_end").alias("return_year"))
        .agg(
            F.count("*").alias("months"),
            F.product(1 + gain * days_in_month / capital_days.cast("double")).alias(
                "growth"
            ),
            F.product(benchmark_factor).alias("benchmark_growth"),
        )
    )


def _solve_annual_growth(flows: Column, closing_value: Column) -> Column:
    """Bisect for the growth factor at which an array of ``(years, amount)`` compounds to the closing value."""

    def residual(growth: Column) -> Column:
        return F.aggregate(
            flows,
            -closing_value,
            lambda acc, flow: acc + flow["amount"] * growth ** flow["years"],
        )

    def bisect_step(low: Column, half_width: Column) -> Column:
        midpoint = low + half_width
        return F.when(residual(midpoint) < 0, midpoint).otherwise(low)

    lower, upper = map(F.lit, GROWTH_BOUNDS)
    half_widths = F.transform(
        F.sequence(F.lit(1), F.lit(BISECTION_ITERATIONS)),
        lambda step: (upper - lower) / 2**step,
    )
    has_root = (residual(lower) < -BRACKET_MARGIN) & (residual(upper) > BRACKET_MARGIN)
    return F.when(has_root, F.aggregate(half_widths, lower, bisect_step))


def money_weighted_returns(
    trades: DataFrame, prices: DataFrame, end_date: date
) -> DataFrame:
    """Compute each account's internal rate of return through ``end_date``, as an annual growth factor.

    Flows are netted per day first, which limits each account's array to one element per date.
    """
    flow = F.struct(
        (F.datediff(F.lit(end_date), "trade_date") / DAYS_PER_YEAR).alias("years"),
        F.col("amount").cast("double").alias("amount"),
    )
    flows = (
        trades.filter(F.col("trade_date") <= end_date)
        .groupBy("account", "trade_date")
        .agg(F.sum(external_flow()).alias("amount"))
        .groupBy("account")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("amount") != 0, flow))).alias(
                "flows"
            )
        )
    )
    growth = _solve_annual_growth(F.col("flows"), F.col("market_value").cast("double"))
    accounts = compute_closing_values(trades, prices, end_date).join(flows, "account")
    return accounts.select("account", "market_value", growth.alias("annual_growth"))
