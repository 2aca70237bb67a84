"""Realized gains, cost basis methods, wash sales and dividends."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import cost_basis, dividends, wash_basis
from lotbook.operators import wash_sales as washes
from lotbook.plans.inputs import InputTables
from lotbook.settings import DEFAULTS, Settings


def realized_gains_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate short-term and long-term realized gains and losses by account and year."""
    return cost_basis.gains_by_year(InputTables(spark, data_dir, settings).trades)


def fifo_realized_gains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sale's FIFO gain, for comparison with the lot specified in the ledger."""
    return cost_basis.fifo_gains(InputTables(spark, data_dir, settings).ledger)


def average_cost_basis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each holding's remaining and sold cost basis with the moving average method used by funds."""
    return cost_basis.average_cost(InputTables(spark, data_dir, settings).ledger)


def wash_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find losses that are disallowed because the symbol was repurchased within 30 days."""
    return washes.wash_sales(InputTables(spark, data_dir, settings).trades)


def wash_sale_adjusted_basis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each lot's basis and holding period after carrying disallowed losses into replacement lots."""
    return wash_basis.adjusted_basis(InputTables(spark, data_dir, settings).trades)


def dividend_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each holder's price-implied dividend with the reinvestment recorded that day."""
    inputs = InputTables(spark, data_dir, settings)
    return dividends.reconcile_dividends(inputs.trades, inputs.prices)
