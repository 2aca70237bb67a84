"""Model the three warehouse tables as a star schema with conformed account, symbol and date dimensions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.operators.keyed import lookup_join, all_not_null
from lotbook.operators.trades import SELL, is_type, with_trade_date_and_price

# The surrogate key and natural key columns of each dimension.
DIMENSIONS = {
    "dim_account": ("account_key", "account"),
    "dim_symbol": ("symbol_key", "symbol"),
    "dim_date": ("date_key", "fact_date"),
}
# Key of the unknown member, used for null values and for dimensions that do not apply to a fact.
UNKNOWN_KEY = -1


def build_natural_key_facts(
    ledger: DataFrame, cash: DataFrame, prices: DataFrame
) -> dict[str, DataFrame]:
    """Return each table's rows with ``source_id`` and the natural keys of all three dimensions."""
    null_string = F.lit(None).cast("string")
    trades = with_trade_date_and_price(
        ledger.withColumn("is_sale", is_type(SELL))
    ).drop("is_sale", "trade_price")
    bars = prices.drop("stored_symbol")
    return {
        "trade": trades.withColumnsRenamed(
            {"trade_id": "source_id", "trade_date": "fact_date"}
        ),
        "cash": cash.withColumn("symbol", null_string).withColumnsRenamed(
            {"cash_id": "source_id", "cash_date": "fact_date"}
        ),
        "price": bars.withColumn("account", null_string).withColumnsRenamed(
            {"prices_id": "source_id", "bar_date": "fact_date"}
        ),
    }


def _build_dimension(name: str, key: Column, *sources: DataFrame) -> DataFrame:
    surrogate_key, natural_key = DIMENSIONS[name]
    unknown_member = (
        sources[0].sparkSession.range(1, numPartitions=1).select(F.lit(None))
    )
    members = (
        reduce(DataFrame.union, [*sources, unknown_member]).toDF(natural_key).distinct()
    )
    return members.select(
        F.when(F.col(natural_key).isNull(), UNKNOWN_KEY)
        .otherwise(key)
        .alias(surrogate_key),
        natural_key,
    )


def build_dimensions(
    ledger: DataFrame, cash: DataFrame, prices: DataFrame
) -> dict[str, DataFrame]:
    """Build the three dimensions. Generated keys are nondeterministic, so store them before joining facts."""
    generated_id = F.monotonically_increasing_id()
    fact_date = F.col("fact_date")
    dates = _build_dimension(
        "dim_date",
        F.year(fact_date).cast("long") * 10_000
        + F.month(fact_date) * 100
        + F.day(fact_date),
        ledger.select(F.explode(F.array("purchase_date", "sell_date"))),
        cash.select("cash_date"),
        prices.select("bar_date"),
    )
    return {
        "dim_account": _build_dimension(
            "dim_account",
            generated_id,
            ledger.select("account"),
            cash.select("account"),
        ),
        "dim_symbol": _build_dimension(
            "dim_symbol", generated_id, ledger.select("symbol"), prices.select("symbol")
        ),
        "dim_date": dates.withColumns(
            {
                "fact_year": F.year(fact_date),
                "fact_quarter": F.quarter(fact_date),
                "fact_month": F.month(fact_date),
            }
        ),
    }


def with_keys(
    facts: DataFrame, stored_dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace the natural keys in ``facts`` with the dimensions' surrogate keys."""
    for name, (surrogate_key, natural_key) in DIMENSIONS.items():
        members = stored_dimensions[name].select(surrogate_key, natural_key)
        facts = lookup_join(
            facts, members, [natural_key], "left", nulls_match=True
        ).drop(natural_key)
    return facts


def join_dimensions(
    facts: DataFrame, stored_dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join facts to their dimensions by surrogate key, setting ``is_resolved`` when every key matches."""
    for name, (surrogate_key, _) in DIMENSIONS.items():
        facts = lookup_join(
            facts,
            stored_dimensions[name].withColumn(name, F.lit(True)),
            [surrogate_key],
            "left",
        )
    return facts.withColumn("is_resolved", all_not_null(*DIMENSIONS)).drop(*DIMENSIONS)
