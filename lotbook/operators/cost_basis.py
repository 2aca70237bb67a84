"""Realized gains by tax year, and cost basis methods other than specific lot identification.

FIFO and average cost are usually computed by looping over a holding's trades. Both are expressed
here as running sums and maxima, which can be distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import (
    round_to_cents,
    money_sum,
    coalesce_zero,
    cast_shares,
)
from lotbook.operators.running import (
    Step,
    after,
    before,
    running_max,
    running_min,
    apply_running_windows,
    total,
)
from lotbook.operators.trades import (
    complete_trades,
    when_purchase,
    when_sale,
    signed,
    trade_amount,
)
from lotbook.schemas import HOLDING_KEY

# Within a day, purchases sort before sales.
TRADE_ORDER = ["trade_date", "is_sale", "trade_id"]

# Wide enough for any sum of shares times prices without loss of precision.
_EXACT_AMOUNT_TYPE = "decimal(30,8)"


def gains_by_year(trades: DataFrame) -> DataFrame:
    """Sum proceeds, cost basis, gains and losses per account, sale year and term (long if held over a year)."""
    is_long_term = F.col("sell_date") > F.add_months("purchase_date", 12)
    sales = trades.filter("is_sale").select(
        "account",
        F.year("sell_date").alias("sale_year"),
        F.when(is_long_term, "long").otherwise("short").alias("term"),
        round_to_cents(trade_amount()).alias("proceeds"),
        round_to_cents(F.col("shares") * F.col("purchase_price")).alias("cost_basis"),
    )
    realized_pl = F.col("proceeds") - F.col("cost_basis")
    return sales.groupBy("account", "sale_year", "term").agg(
        F.count("*").alias("sale_count"),
        money_sum("proceeds").alias("proceeds"),
        money_sum("cost_basis").alias("cost_basis"),
        money_sum(F.when(realized_pl > 0, realized_pl)).alias("gains"),
        money_sum(F.when(realized_pl < 0, realized_pl)).alias("losses"),
    )


def _with_running_positions(ledger: DataFrame, *extra_steps: Step) -> DataFrame:
    """Return complete trades with shares ``held`` before each, shares ``covered`` per sale and prior purchase totals.

    Sales are capped at the shares held. The cumulative oversold quantity equals the furthest the
    uncapped net position has fallen below zero, so adding it back gives the shares held.
    """
    signed_shares = signed(F.col("shares"))
    held_shares = cast_shares(
        coalesce_zero("net_before") - F.least("deepest", F.lit(0))
    )
    return apply_running_windows(
        complete_trades(ledger).drop("transaction_type", "purchase_date", "sell_date"),
        HOLDING_KEY,
        before(
            TRADE_ORDER,
            net_before=total(signed_shares),
            bought_before=total(when_purchase("shares")),
            paid_before=total(when_purchase(trade_amount())),
        ),
        before(
            TRADE_ORDER,
            deepest=running_min(
                cast_shares(coalesce_zero("net_before") + signed_shares)
            ),
        ),
        lambda df: df.withColumns(
            {"held": held_shares, "covered": when_sale(F.least("shares", held_shares))}
        ),
        *extra_steps,
        sized_like=ledger,
    )


def _cumulative_share_boundaries(covered_trades: DataFrame) -> DataFrame:
    """Emit a cumulative share offset (``point``) for the start of each purchase and the start and end of each sale."""
    bought_before = cast_shares(coalesce_zero("bought_before"))
    covered_shares = F.col("covered")
    sale_start = cast_shares(bought_before - F.col("held"))
    purchase = F.struct(
        bought_before.alias("start"),
        coalesce_zero("paid_before").cast(_EXACT_AMOUNT_TYPE).alias("paid"),
        F.col("purchase_price").alias("price"),
    )
    boundaries = F.when(
        F.col("is_sale"), F.array(sale_start, cast_shares(sale_start + covered_shares))
    ).otherwise(F.array(bought_before))
    return covered_trades.select(
        "trade_id",
        *HOLDING_KEY,
        "is_sale",
        covered_shares.alias("covered_shares"),
        cast_shares(F.col("shares") - covered_shares).alias("uncovered_shares"),
        round_to_cents(covered_shares * F.col("purchase_price")).alias("named_basis"),
        round_to_cents(covered_shares * F.col("sell_price")).alias("proceeds"),
        when_purchase(purchase).alias("purchase"),
        F.posexplode(boundaries).alias("is_end", "point"),
    )


def _aggregate_fifo_basis(points: DataFrame) -> DataFrame:
    offset_in_lot = F.col("point") - F.col("within.start")
    cumulative_cost = coalesce_zero(
        F.col("within.paid") + offset_in_lot * F.col("within.price")
    ).cast(_EXACT_AMOUNT_TYPE)
    fifo_basis = round_to_cents(
        F.sum(F.when(F.col("is_end") == 1, cumulative_cost).otherwise(-cumulative_cost))
    )
    return (
        points.filter("is_sale")
        .groupBy("trade_id", *HOLDING_KEY, "covered_shares", "uncovered_shares")
        .agg(
            fifo_basis.alias("fifo_basis"),
            *[F.max(name).alias(name) for name in ("named_basis", "proceeds")],
        )
        .withColumn(
            "fifo_gain", round_to_cents(F.col("proceeds") - F.col("fifo_basis"))
        )
    )


def fifo_gains(ledger: DataFrame) -> DataFrame:
    """Compute each sale's FIFO cost basis and gain, alongside its specific-lot basis.

    Each sale consumes an interval of the holding's cumulative purchased shares. Its basis is the
    cumulative cost at the interval's end minus that at its start. Both boundaries are sorted together
    with the purchases to find the lots that contain them, which avoids joining sales to lots.
    """
    find_purchase = before(
        ["point", "is_sale", "trade_id"], within=running_max("purchase")
    )
    return _with_running_positions(
        ledger, _cumulative_share_boundaries, find_purchase, _aggregate_fifo_basis
    )


def average_cost(ledger: DataFrame) -> DataFrame:
    """Compute each holding's shares and cost basis using the average cost method.

    Each sale scales the pooled cost by the fraction of shares remaining. A purchase's remaining cost is its
    original cost times the product of those fractions over all later sales, computed as a sum of logarithms.
    """
    covered_shares = F.col("covered")
    remaining_shares = F.col("held") - covered_shares
    log_remaining_fraction = F.when(
        remaining_shares > 0, -F.log1p(covered_shares.cast("double") / remaining_shares)
    ).when(remaining_shares == 0, float("-inf"))
    positions = _with_running_positions(
        ledger, after(TRADE_ORDER, log_left=total(log_remaining_fraction))
    )

    cost = when_purchase(trade_amount()).cast("double")
    shares = cast_shares(F.sum(F.coalesce(-covered_shares, "shares")))
    cost_basis = coalesce_zero(F.sum(cost * F.exp(coalesce_zero("log_left"))))
    return positions.groupBy(*HOLDING_KEY).agg(
        shares.alias("shares"),
        cost_basis.alias("cost_basis"),
        F.try_divide(cost_basis, shares).alias("average_cost"),
        coalesce_zero(F.sum(cost * -F.expm1("log_left"))).alias("sold_cost"),
        coalesce_zero(F.sum(covered_shares * F.col("sell_price")))
        .cast("double")
        .alias("proceeds"),
    )
