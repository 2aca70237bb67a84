"""Account values and returns over time."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import account_returns, valuation
from lotbook.operators.bars import filter_traded_bars
from lotbook.plans.inputs import InputTables
from lotbook.settings import DEFAULTS, Settings


def daily_portfolio_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute one account's value per trading day: its positions at the last known close, plus cash."""
    inputs = InputTables(spark, data_dir, settings, settings.account)
    prices = filter_traded_bars(inputs.prices, inputs.ledger, settings.benchmark)
    return valuation.compute_daily_value(
        inputs.trades, inputs.cash, prices, settings.benchmark
    )


def month_end_account_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's value and cumulative net investment at each month end."""
    inputs = InputTables(spark, data_dir, settings)
    return valuation.compute_month_end_values(
        inputs.trades, inputs.prices, settings.period_end
    )


def benchmark_shadow_portfolio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's month-end value as if it had traded the benchmark with the same cash flows."""
    inputs = InputTables(spark, data_dir, settings)
    return valuation.compute_shadow_portfolio(
        inputs.trades, inputs.prices, settings.benchmark, settings.period_end
    )


def time_weighted_return(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's time-weighted return per year, alongside the benchmark's return."""
    inputs = InputTables(spark, data_dir, settings)
    return account_returns.time_weighted_returns(
        inputs.trades, inputs.prices, settings.benchmark, settings.period_end
    )


def money_weighted_return(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's annualized money-weighted return from its purchases, sales and closing value."""
    inputs = InputTables(spark, data_dir, settings)
    return account_returns.money_weighted_returns(
        inputs.trades, inputs.prices, settings.period_end
    )


def holding_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each account's holding periods, from opening a position to fully closing it."""
    return valuation.holding_spells(InputTables(spark, data_dir, settings).trades)
