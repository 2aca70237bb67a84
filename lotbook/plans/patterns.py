"""Trading patterns across all accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import activity, similarity
from lotbook.plans.inputs import InputTables
from lotbook.settings import DEFAULTS, Settings

FREQUENT_PERCENT = 1
MIN_SIMILARITY = Fraction(7, 10)
# Accounts with fewer symbols than this can appear similar by chance.
MIN_SYMBOLS = 5


def approx_active_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct accounts trading each symbol per month and over the trailing year."""
    return activity.active_accounts(InputTables(spark, data_dir, settings).trades)


def approx_sale_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate lower, median and upper quantiles of sale returns and median days held, per symbol and overall."""
    return activity.sale_quantiles(InputTables(spark, data_dir, settings).trades)


def most_traded_symbols(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each quarter, find the symbols that make up at least 1% of its trades."""
    return activity.frequent_symbols(
        InputTables(spark, data_dir, settings).trades, FREQUENT_PERCENT
    )


def similar_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find account pairs with at least 70% symbol overlap, which suggests a model portfolio or duplicate ledger."""
    return similarity.find_similar_accounts(
        InputTables(spark, data_dir, settings).ledger, MIN_SIMILARITY, MIN_SYMBOLS
    )
