"""Reports for account owners, and the star schema used by reporting tools."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators import (
    activity,
    cash,
    dashboard,
    holdings_reports,
    lots,
    performance,
    star,
)
from lotbook.operators.bars import filter_traded_bars, with_placeholder_bars
from lotbook.operators.trades import complete_trades
from lotbook.plans.inputs import InputTables
from lotbook.plans.performance import unrealized_lots
from lotbook.session import run_concurrently
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources.files import join_path, overwrite
from lotbook.sources.scratch import materialize, get_output_folder

TOP_N = 5

# The measure column reported as ``amount`` for each fact table.
_MEASURE_BY_FACT = {"trade": "shares", "cash": "cash_amount", "price": "adj_close"}


def _get_reported_holdings(inputs: InputTables, settings: Settings) -> DataFrame:
    return performance.get_reported_holdings(
        inputs.ledger, inputs.prices, settings.benchmark, settings.valuation_date
    )


def account_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each account's value, profit and performance against the benchmark."""
    inputs = InputTables(spark, data_dir, settings)
    return holdings_reports.account_summary(
        _get_reported_holdings(inputs, settings), inputs.cash
    )


def allocation_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each account's holdings by descending value, with individual and cumulative weights."""
    inputs = InputTables(spark, data_dir, settings)
    return holdings_reports.allocation_weights(
        lots.get_long_holdings(inputs.ledger, inputs.prices)
    )


def best_and_worst_holdings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's top and bottom five symbols by excess profit over the benchmark."""
    return holdings_reports.rank_best_and_worst(
        _get_reported_holdings(InputTables(spark, data_dir, settings), settings), TOP_N
    )


def symbol_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's total exposure and concentration across all accounts."""
    inputs = InputTables(spark, data_dir, settings)
    return holdings_reports.compute_symbol_exposure(
        lots.get_valued_holdings(inputs.ledger, inputs.prices)
    )


def holding_age_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each account's open lots and their unrealized losses by age band."""
    return holdings_reports.aggregate_by_age_band(
        unrealized_lots(spark, data_dir, settings), settings.valuation_date
    )


def reinvested_dividends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate reinvested dividends by holding and year."""
    return activity.reinvested_dividends(InputTables(spark, data_dir, settings).trades)


def trading_activity_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up amounts bought, reinvested and sold by month, year and account, with a grand total."""
    return activity.activity_rollup(InputTables(spark, data_dir, settings).trades)


def monthly_cash_balances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's closing and mean cash balance per month, including months with no records."""
    return cash.monthly_balances(
        InputTables(spark, data_dir, settings).cash, settings.period_end
    )


def cash_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each account's deposits and withdrawals from its balances and the trades between them."""
    inputs = InputTables(spark, data_dir, settings)
    return cash.implied_deposits(inputs.cash, inputs.trades)


def dashboard_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh one account's stored report from the three tables and the performance view's metrics.

    Returns the ``holdings`` page, which has a ``line`` for each holding, one for each ``section``
    (open, closed, cash) and a total. Each line has value, cost, profit, benchmark profit, dividends and
    the ratios derived from them. The ``history`` page has the account's value at each month end.
    Published views are not modified.
    """
    inputs = InputTables(spark, data_dir, settings, settings.account)
    folder = get_output_folder(spark, settings, "dashboard")
    ledger = materialize(inputs.ledger)
    bars = inputs.prices.drop("open_price", "high_price", "low_price", "volume")
    prices = materialize(
        with_placeholder_bars(
            filter_traded_bars(bars, ledger, settings.benchmark), bars
        )
    )
    trades = complete_trades(ledger)

    def write_holdings_page() -> DataFrame:
        metrics = performance.get_reported_holdings(
            ledger, prices, settings.benchmark, settings.valuation_date
        )
        amounts = dashboard.compute_report_amounts(metrics, trades, inputs.cash)
        return overwrite(
            dashboard.with_report_metrics(materialize(amounts)),
            join_path(folder, "holdings"),
        )

    def write_history_page() -> DataFrame:
        monthly_values = dashboard.value_history(
            trades, inputs.cash, prices, settings.benchmark, settings.period_end
        )
        return overwrite(monthly_values, join_path(folder, "history"))

    holdings, _ = run_concurrently(spark, [write_holdings_page, write_history_page])
    return holdings


def build_star_schema(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write three dimension and three fact tables, and return all facts joined to their dimensions.

    Raises:
        ValueError: if a stored fact has a foreign key with no matching dimension row.
    """
    inputs = InputTables(spark, data_dir, settings)
    folder = get_output_folder(spark, settings, "star")
    tables = inputs.ledger, inputs.cash, inputs.prices

    def write_tables(
        dfs_by_name: dict[str, DataFrame], prefix: str = ""
    ) -> dict[str, DataFrame]:
        writes = [
            partial(overwrite, df, join_path(folder, prefix + name))
            for name, df in dfs_by_name.items()
        ]
        return dict(zip(dfs_by_name, run_concurrently(spark, writes), strict=True))

    dimensions = write_tables(star.build_dimensions(*tables))
    natural_key_facts = star.build_natural_key_facts(*tables)
    facts = write_tables(
        {
            name: star.with_keys(df, dimensions)
            for name, df in natural_key_facts.items()
        },
        "fact_",
    )

    keys = [key for key, _ in star.DIMENSIONS.values()]
    projected_facts = [
        facts[name].select(
            F.lit(name).alias("fact_name"),
            "source_id",
            *keys,
            F.col(measure).alias("amount"),
        )
        for name, measure in _MEASURE_BY_FACT.items()
    ]
    joined_df = star.join_dimensions(
        reduce(DataFrame.unionByName, projected_facts), dimensions
    )
    if orphan_count := joined_df.filter("NOT is_resolved").count():
        raise ValueError(
            f"{orphan_count} facts in {folder} have a key that their dimension lacks"
        )
    return joined_df.select(
        "fact_name",
        "source_id",
        *star.DIMENSIONS["dim_account"],
        *star.DIMENSIONS["dim_symbol"],
        "fact_date",
        "fact_year",
        "fact_quarter",
        "amount",
    )
