"""Data quality reports on rejected input and on suspect records in the loaded tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.cells import CASH_TAB, TRADE_TAB
from lotbook.operators import ledger_checks, price_checks
from lotbook.operators.cleaning import get_invalid_cells
from lotbook.operators.profile import profile_columns
from lotbook.plans.inputs import InputTables
from lotbook.schemas import WAREHOUSE_TABLES
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources.exports import read_tab


def rejected_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cells in both tabs that cause their rows to be rejected, with the reason for each."""
    invalid_cell_dfs = [
        get_invalid_cells(read_tab(spark, data_dir, tab, settings), layout).select(
            F.lit(tab).alias("tab"), "*"
        )
        for tab, layout in {"raw_portfolio": TRADE_TAB, "raw_cash": CASH_TAB}.items()
    ]
    return reduce(DataFrame.unionByName, invalid_cell_dfs)


def ledger_rule_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find trades with an unknown type, missing or invalid values, or fields that do not apply to their type."""
    return ledger_checks.find_rule_violations(
        InputTables(spark, data_dir, settings).ledger
    )


def orphan_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sales that match no lot, and suggest the most likely intended lot for each."""
    return ledger_checks.orphan_sales(InputTables(spark, data_dir, settings).ledger)


def oversold_lots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find lots with more shares sold than purchased, and the first sale that oversold each."""
    return ledger_checks.find_oversold_lots(
        InputTables(spark, data_dir, settings).trades
    )


def duplicate_trades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ledger rows that duplicate an earlier entry."""
    return ledger_checks.find_duplicate_trades(
        InputTables(spark, data_dir, settings).ledger
    )


def off_market_trades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find trades priced more than 5% outside the day's trading range."""
    inputs = InputTables(spark, data_dir, settings)
    return ledger_checks.find_off_market_trades(inputs.trades, inputs.prices)


def unpriced_holdings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find open holdings with a missing or stale price."""
    inputs = InputTables(spark, data_dir, settings)
    return price_checks.find_unpriced_holdings(inputs.ledger, inputs.prices)


def missing_benchmark_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find dates whose trades are excluded from the benchmark comparison because there is no valid level."""
    inputs = InputTables(spark, data_dir, settings)
    return price_checks.find_missing_benchmark_days(
        inputs.ledger, inputs.prices, settings.benchmark
    )


def faulty_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find loaded bars with missing or invalid values, or with a duplicate or conflicting bar in a later load."""
    return price_checks.find_invalid_bars(InputTables(spark, data_dir, settings).prices)


def price_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ranges of consecutive trading days missing within each symbol's price history."""
    return price_checks.price_gaps(
        InputTables(spark, data_dir, settings).prices, settings.benchmark
    )


def warehouse_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column of the three warehouse tables, as stored."""
    inputs = InputTables(spark, data_dir, settings)
    profile_dfs = [
        profile_columns(inputs.table(name)).select(F.lit(name).alias("table_name"), "*")
        for name in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, profile_dfs)
