"""Detect wash sales: sales at a loss where the account bought the same symbol within 30 days before or after."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.numbers import round_to_cents, coalesce_zero, cast_shares
from lotbook.operators.keyed import lookup_join
from lotbook.operators.trades import when_purchase
from lotbook.schemas import ACCOUNT_LOT_KEY, HOLDING_KEY

WASH_WINDOW_DAYS = 30


def wash_sales(trades: DataFrame) -> DataFrame:
    """Return sales at a loss that have replacement purchases, with the disallowed portion of each loss.

    Purchases are aggregated by day and then over the wash sale window; the sale's own lot is subtracted afterwards.
    """
    loss_per_share = F.col("purchase_price") - F.col("sell_price")
    is_loss = F.col("is_sale") & (loss_per_share > 0)
    purchased_shares = when_purchase("shares")
    wash_window = (
        Window.partitionBy(*HOLDING_KEY)
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(-WASH_WINDOW_DAYS, WASH_WINDOW_DAYS)
    )
    window_totals = (
        trades.filter(is_loss | ~F.col("is_sale"))
        .groupBy(*HOLDING_KEY, "trade_date")
        .agg(
            F.count(purchased_shares).alias("purchases"),
            cast_shares(F.sum(purchased_shares)).alias("bought"),
            F.bool_or("is_sale").alias("has_loss"),
        )
        .withColumns(
            {name: F.sum(name).over(wash_window) for name in ("purchases", "bought")}
        )
        .filter(F.col("has_loss") & (F.col("purchases") > 0))
    )
    lot_totals = (
        trades.filter("NOT is_sale")
        .groupBy(*ACCOUNT_LOT_KEY)
        .agg(
            F.count("*").alias("own_purchases"),
            cast_shares(F.sum("shares")).alias("own_bought"),
        )
    )
    losses = lookup_join(
        trades.filter(is_loss), window_totals, [*HOLDING_KEY, "trade_date"]
    )
    losses = lookup_join(losses, lot_totals, ACCOUNT_LOT_KEY, "left")

    own_lot_in_window = (
        F.abs(F.datediff("sell_date", "purchase_date")) <= WASH_WINDOW_DAYS
    )
    replacement_count = F.col("purchases") - coalesce_zero(
        F.when(own_lot_in_window, F.col("own_purchases"))
    )
    replacement_shares = cast_shares(
        F.col("bought") - coalesce_zero(F.when(own_lot_in_window, F.col("own_bought")))
    )
    return losses.filter(replacement_count > 0).select(
        "trade_id",
        *HOLDING_KEY,
        "sell_date",
        round_to_cents(F.col("shares") * loss_per_share).alias("loss"),
        replacement_count.alias("replacements"),
        replacement_shares.alias("replacement_shares"),
        round_to_cents(F.least("shares", replacement_shares) * loss_per_share).alias(
            "washed_loss"
        ),
    )
