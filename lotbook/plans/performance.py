"""Lot accounting jobs: the performance view and its intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators import bars, benchmark, lots, performance, rules
from lotbook.operators.trades import get_account_movements
from lotbook.plans.inputs import InputTables
from lotbook.plans.views import ALL_ACCOUNTS_VIEW, METRICS_VIEW, publish_view
from lotbook.schemas import ACCOUNT_LOT_KEY, HOLDING_KEY
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources.catalog import Database
from lotbook.sources.scratch import get_output_folder
from lotbook.sources.snapshots import write_snapshots

BACKFILL_QUARTERS = 12


def _publish_view(
    spark: SparkSession, data_dir: str, settings: Settings, view: str
) -> DataFrame:
    """Publish a view over the batch's warehouse tables if configured, otherwise over the tables in ``data_dir``."""
    tables_dir = InputTables(spark, data_dir, settings).tables_dir
    if settings.warehouse_dir:
        database = Database.of_warehouse(
            spark, settings.database, settings.warehouse_dir
        )
        database.attach_load(tables_dir)
    else:
        database = Database(
            spark,
            f"{settings.database}_books",
            get_output_folder(spark, settings, "books"),
        )
        for table in ("portfolio", "prices"):
            database.attach(table, tables_dir)
    publish_view(database, view, settings)
    return database.read(view)


def _get_reported_holdings(inputs: InputTables, settings: Settings) -> DataFrame:
    return performance.get_reported_holdings(
        inputs.ledger, inputs.prices, settings.benchmark, settings.valuation_date
    )


def _get_open_totals(inputs: InputTables, settings: Settings) -> DataFrame:
    totals = performance.compute_holding_totals(
        inputs.ledger, inputs.prices, settings.benchmark, settings.valuation_date
    )
    return totals.filter("is_open AND symbol IS NOT NULL")


def portfolio_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a view of one account's shares, cost basis, P&L, benchmark P&L and years held per symbol."""
    return _publish_view(spark, data_dir, settings, METRICS_VIEW)


def portfolio_metrics_all_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the performance view with all accounts combined into a single portfolio."""
    return _publish_view(spark, data_dir, settings, ALL_ACCOUNTS_VIEW)


def portfolio_metrics_by_account(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's performance metrics in a single DataFrame."""
    inputs = InputTables(spark, data_dir, settings)
    return performance.compute_metrics_by_account(
        inputs.ledger, inputs.prices, settings.benchmark, settings.valuation_date
    )


def portfolio_metrics_by_quarter(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    quarters: int = BACKFILL_QUARTERS,
) -> DataFrame:
    """Backfill one account's performance snapshots for recent quarter ends, preserving other snapshots."""
    inputs = InputTables(spark, data_dir, settings, settings.account)
    quarter_ends = settings.quarter_ends(quarters)
    metrics = performance.compute_metrics_as_of(
        inputs.ledger, inputs.prices, settings.benchmark, quarter_ends
    )
    return write_snapshots(
        metrics, get_output_folder(spark, settings, "quarterly_metrics"), quarter_ends
    )


def open_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return performance metrics for each account's open positions."""
    holdings = _get_reported_holdings(InputTables(spark, data_dir, settings), settings)
    return holdings.filter("is_open").select("account", *rules.METRIC_COLUMNS)


def closed_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return performance metrics for each account's closed positions."""
    holdings = _get_reported_holdings(InputTables(spark, data_dir, settings), settings)
    return holdings.filter("NOT is_open").select("account", *rules.METRIC_COLUMNS)


def unrealized_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cost basis, unrealized P&L, benchmark P&L and mean age for each priced open holding."""
    totals = _get_open_totals(InputTables(spark, data_dir, settings), settings)
    return totals.filter("is_priced").select(*HOLDING_KEY, *rules.UNREALIZED_TOTALS)


def vanished_symbols(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cost basis and realized P&L for open holdings that the view omits because they have no price bars."""
    unpriced = _get_open_totals(
        InputTables(spark, data_dir, settings), settings
    ).filter("NOT is_priced")
    return unpriced.select(
        *HOLDING_KEY, "current_shares", "tot_unr_cost_basis", "tot_real_pl"
    )


def lot_purchases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the shares purchased per lot, including reinvestments."""
    purchases = get_account_movements(
        InputTables(spark, data_dir, settings).ledger
    ).filter("NOT is_sale")
    return lots.sum_shares_per_lot(purchases, "shares_purchased")


def lot_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the shares sold per referenced lot, whether or not that lot exists."""
    sales = get_account_movements(InputTables(spark, data_dir, settings).ledger).filter(
        "is_sale"
    )
    return lots.sum_shares_per_lot(sales, "shares_sold")


def lot_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the shares purchased and sold for each lot."""
    matched = lots.compute_account_lots(InputTables(spark, data_dir, settings).ledger)
    return matched.select(*ACCOUNT_LOT_KEY, "shares_purchased", "shares_sold")


def lot_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each lot's remaining shares, cost basis and age, with purchase-date and current benchmark levels."""
    inputs = InputTables(spark, data_dir, settings)
    return performance.compute_lot_positions(
        inputs.ledger, inputs.prices, settings.benchmark, settings.valuation_date
    )


def open_holdings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return net shares per account and symbol. Oversold holdings are negative."""
    return lots.open_holdings(InputTables(spark, data_dir, settings).ledger)


def unrealized_lots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute unrealized P&L for each lot of an open holding, and benchmark P&L on the same investment."""
    inputs = InputTables(spark, data_dir, settings)
    return performance.compute_unrealized_lots(
        inputs.ledger, inputs.prices, settings.benchmark, settings.valuation_date
    )


def realized_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sale's cost basis, proceeds and holding period, with benchmark levels at purchase and sale."""
    inputs = InputTables(spark, data_dir, settings)
    return performance.compute_realized_sales(
        inputs.ledger, inputs.prices, settings.benchmark
    )


def realized_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute realized P&L per account and symbol, including symbols omitted from the view."""
    inputs = InputTables(spark, data_dir, settings)
    return performance.compute_realized_totals(
        inputs.ledger, inputs.prices, settings.benchmark
    )


def latest_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the adjusted close of each symbol's latest bar, which is used to value holdings."""
    return bars.get_latest_bars(InputTables(spark, data_dir, settings).prices)


def price_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each symbol's loaded bars from newest to oldest."""
    return bars.rank_by_recency(InputTables(spark, data_dir, settings).prices)


def benchmark_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the benchmark's adjusted close for each date on which it has a bar."""
    return benchmark.get_benchmark_series(
        InputTables(spark, data_dir, settings).prices, settings.benchmark
    ).drop("symbol")


def latest_benchmark_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest date in the price table and the benchmark level on that date (null if missing)."""
    level = benchmark.get_final_benchmark_level(
        InputTables(spark, data_dir, settings).prices, settings.benchmark
    )
    return level.withColumnRenamed("benchmark_now", "sp500_price")


def benchmark_at_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the benchmark level on each lot's exact purchase date."""
    inputs = InputTables(spark, data_dir, settings)
    lots_with_benchmark = performance.get_lots_with_benchmark(
        inputs.ledger, inputs.prices, settings.benchmark
    )
    return lots_with_benchmark.select(
        *ACCOUNT_LOT_KEY, F.col("benchmark_bought").alias("sp500_cost_basis")
    )


def benchmark_gain_nearest_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute benchmark P&L per holding, forward-filling the level for trade dates without a benchmark bar."""
    inputs = InputTables(spark, data_dir, settings)
    return performance.benchmark_gain_nearest_day(
        inputs.ledger, inputs.prices, settings.benchmark
    )
