"""Price history analytics and per-account risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import correlations, market, risk, timing
from lotbook.operators.lots import get_long_holdings
from lotbook.plans.inputs import InputTables
from lotbook.settings import DEFAULTS, Settings

TOP_HOLDINGS = 10


def daily_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute bar-to-bar returns and cumulative growth for each symbol and the benchmark."""
    return market.compute_daily_returns(
        InputTables(spark, data_dir, settings).prices, settings.benchmark
    )


def monthly_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily prices into monthly OHLCV bars per symbol."""
    return market.aggregate_monthly_bars(InputTables(spark, data_dir, settings).prices)


def rolling_price_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 50-bar and 200-bar moving averages, 52-week range and 21-bar volatility as of each bar."""
    return market.compute_rolling_statistics(
        InputTables(spark, data_dir, settings).prices
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    return market.compute_max_drawdowns(InputTables(spark, data_dir, settings).prices)


def benchmark_beta(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's beta, annualized alpha, correlation and tracking error against the benchmark."""
    regressions = market.fit_benchmark_regressions(
        InputTables(spark, data_dir, settings).prices, settings.benchmark
    )
    return regressions.select(
        "symbol", "pairs", "beta", "alpha", "correlation", "tracking_error"
    )


def sale_timing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each sale price with the highest and lowest closes of its holding period."""
    inputs = InputTables(spark, data_dir, settings)
    return timing.sale_timing(inputs.trades, inputs.prices)


def holding_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations of daily returns among each account's ten largest holdings."""
    inputs = InputTables(spark, data_dir, settings)
    holdings = get_long_holdings(inputs.ledger, inputs.prices)
    return correlations.top_holding_correlations(holdings, inputs.prices, TOP_HOLDINGS)


def account_value_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 95% historical value at risk of each account's current holdings from recent daily returns."""
    inputs = InputTables(spark, data_dir, settings)
    return risk.compute_value_at_risk(
        get_long_holdings(inputs.ledger, inputs.prices),
        inputs.prices,
        settings.benchmark,
    )


def minimum_variance_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute minimum-variance portfolio weights for each account's current holdings."""
    inputs = InputTables(spark, data_dir, settings)
    holdings = get_long_holdings(inputs.ledger, inputs.prices)
    return risk.compute_minimum_variance_weights(
        holdings, inputs.prices, settings.benchmark
    )
