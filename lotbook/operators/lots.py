"""Match sales to tax lots and compute the remaining holdings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import round_to_cents, cast_shares
from lotbook.operators import rules
from lotbook.operators.bars import get_latest_bars
from lotbook.operators.keyed import lookup_join, all_not_null, spread
from lotbook.operators.trades import get_account_movements
from lotbook.schemas import ACCOUNT_LOT_KEY, HOLDING_KEY, LOT_KEY

# Each symbol's lots are salted across this many buckets.
SALT_BUCKETS = 32
SALTED_KEY = ["symbol", "slice"]


def compute_lot_balances(
    movements: DataFrame, scope: str = "account", *passthrough_columns: str
) -> DataFrame:
    """Compute the remaining shares and cost of each lot within each value of the ``scope`` column.

    Purchases and sales are matched in one aggregation rather than a join, so large lots are partially
    aggregated before the shuffle. ``passthrough_columns`` are retained and must be constant within a lot.
    """
    lots = movements.groupBy(scope, *LOT_KEY, *passthrough_columns).agg(
        *rules.columns(rules.LOT_SUMS)
    )
    return (
        lots.filter("is_lot")
        .drop("is_lot")
        .select("*", *rules.columns(rules.LOT_BALANCES))
    )


def compute_account_lots(ledger: DataFrame) -> DataFrame:
    """Compute lot balances for every account."""
    return compute_lot_balances(get_account_movements(ledger))


def join_lots_by_symbol(ledger: DataFrame, symbol_lookup: DataFrame) -> DataFrame:
    """Compute lots as in ``compute_account_lots`` and left join ``symbol_lookup``, shuffling the ledger only once.

    A holding's lots from the same year share a salt, so per-holding aggregation is mostly partition-local,
    while a skewed symbol, account or holding is still distributed across several tasks.
    """
    salt = F.pmod(F.hash("account", F.year("purchase_date")), F.lit(SALT_BUCKETS))
    lots = compute_lot_balances(
        spread(get_account_movements(ledger).withColumn("slice", salt), SALTED_KEY),
        "account",
        "slice",
    )
    salted_lookup = symbol_lookup.withColumn(
        "slice", F.explode(F.lit(list(range(SALT_BUCKETS))))
    )
    return lots.join(salted_lookup.hint("shuffle_hash"), SALTED_KEY, "left").drop(
        "slice"
    )


def sum_shares_per_lot(movements: DataFrame, output_column: str) -> DataFrame:
    """Sum shares by account and lot key into ``output_column``."""
    return movements.groupBy(*ACCOUNT_LOT_KEY).agg(
        cast_shares(F.sum("shares")).alias(output_column)
    )


def open_holdings(ledger: DataFrame) -> DataFrame:
    """Return net ``shares`` and the open lot count for each account and symbol with a nonzero position.

    A ledger partition has nearly as many lots as rows, so map-side aggregation would only cause spills.
    Instead, rows are repartitioned by holding and purchase year, and only the yearly totals are shuffled again.
    """
    movements = get_account_movements(ledger).withColumn(
        "year", F.year("purchase_date")
    )
    holdings = compute_lot_balances(
        spread(movements, [*HOLDING_KEY, "year"]), "account", "year"
    ).groupBy(*HOLDING_KEY)
    return holdings.agg(
        cast_shares(F.sum("current_shares")).alias("shares"),
        F.count_if(F.col("current_shares") > 0).alias("open_lots"),
    ).filter(F.col("shares") != 0)


def get_valued_holdings(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Return open holdings with a non-null symbol, adding the latest bar and the resulting ``market_value``."""
    holdings = open_holdings(ledger.filter(all_not_null("symbol")))
    latest_bars = get_latest_bars(prices).withColumn("has_bars", F.lit(True))
    priced = lookup_join(holdings, latest_bars, ["symbol"], "left")
    return priced.withColumn(
        "market_value", round_to_cents(F.col("shares") * F.col("adj_close"))
    )


def get_long_holdings(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ``market_value`` of each holding with positive shares and a positive value."""
    is_long = (F.col("shares") > 0) & (F.col("market_value") > 0)
    return (
        get_valued_holdings(ledger, prices)
        .filter(is_long)
        .select(*HOLDING_KEY, "market_value")
    )
