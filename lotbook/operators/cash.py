"""Cash balances. Each recorded amount is a snapshot that is valid until the next one, not a cash flow."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.dates import month_end, month_number, month_start
from lotbook.functions.numbers import round_to_cents, money_sum, coalesce_zero
from lotbook.operators.keyed import last_per_key, all_not_null
from lotbook.operators.trades import (
    BUY,
    SELL,
    is_type,
    when_purchase,
    when_sale,
    trade_amount,
)
from lotbook.schemas import BALANCE_KEY


def daily_balances(cash: DataFrame, order_column: str = "cash_id") -> DataFrame:
    """Return the last balance entered for each account and day, ignoring rows with a null key or amount."""
    valid_balances = cash.filter(all_not_null(*BALANCE_KEY, "cash_amount"))
    return valid_balances.groupBy(*BALANCE_KEY).agg(
        F.max_by("cash_amount", order_column).alias("cash_amount")
    )


def latest_balances(cash: DataFrame) -> DataFrame:
    """Return each account's most recent ``cash_amount``."""
    valid_balances = cash.filter(all_not_null(*BALANCE_KEY, "cash_amount"))
    return last_per_key(valid_balances, ["account"], ["cash_date", "cash_id"]).select(
        "account", "cash_amount"
    )


def monthly_balances(cash: DataFrame, end_date: date) -> DataFrame:
    """Compute each account's monthly closing and average daily balance, starting from its first balance."""
    account_window = Window.partitionBy("account")
    next_balance_date = F.lead("cash_date").over(account_window.orderBy("cash_date"))
    intervals = daily_balances(cash.filter(F.col("cash_date") <= end_date)).withColumn(
        "until", F.coalesce(F.date_sub(next_balance_date, 1), F.lit(end_date))
    )
    month = F.col("month")
    days_held = (
        F.datediff(
            F.least("until", month_end(month)),
            F.greatest("cash_date", month_start(month)),
        )
        + 1
    )
    monthly_totals = (
        intervals.withColumn(
            "month",
            F.explode(F.sequence(month_number("cash_date"), month_number("until"))),
        )
        .withColumn("days_held", days_held)
        .groupBy("account", "month")
        .agg(
            F.count_if(month_number("cash_date") == month).alias("entries"),
            F.max_by("cash_amount", "cash_date").alias("closing_balance"),
            F.sum(F.col("cash_amount") * F.col("days_held"))
            .cast("double")
            .alias("balance_days"),
            F.sum("days_held").alias("days"),
        )
    )
    change = F.col("closing_balance") - F.lag("closing_balance").over(
        account_window.orderBy("month")
    )
    return monthly_totals.select(
        "account",
        month_end(month).alias("month_end"),
        "entries",
        "closing_balance",
        change.cast("decimal(18,4)").alias("balance_change"),
        (F.col("balance_days") / F.col("days")).alias("average_balance"),
    )


def implied_deposits(cash: DataFrame, trades: DataFrame) -> DataFrame:
    """Infer ``net_deposit`` as the change between an account's consecutive balances not explained by trades.

    Reinvestments do not affect cash. Trades are pre-aggregated by day to bound the size of the windows.
    """
    amount = round_to_cents(trade_amount())
    daily_trades = trades.filter(is_type(BUY, SELL)).groupBy(
        "account", F.col("trade_date").alias("cash_date")
    )
    daily_trades = daily_trades.agg(
        F.count("*").alias("trades"),
        money_sum(when_purchase(amount)).alias("bought"),
        money_sum(when_sale(amount)).alias("sold"),
    )
    date_window = Window.partitionBy("account").orderBy("cash_date")
    daily_activity = daily_balances(cash).unionByName(
        daily_trades, allowMissingColumns=True
    )
    running_totals = daily_activity.withColumns(
        {
            name: coalesce_zero(F.sum(name).over(date_window))
            for name in ("trades", "bought", "sold")
        }
    )

    def diff_from_previous(name: str) -> Column:
        return F.col(name) - F.lag(name).over(date_window)

    periods = running_totals.filter(all_not_null("cash_amount")).select(
        *BALANCE_KEY,
        F.lag("cash_date").over(date_window).alias("previous_date"),
        diff_from_previous("cash_amount").cast("decimal(18,4)").alias("balance_change"),
        diff_from_previous("trades").alias("trades"),
        round_to_cents(diff_from_previous("bought")).alias("bought"),
        round_to_cents(diff_from_previous("sold")).alias("sold"),
    )
    net_deposit = (F.col("balance_change") + F.col("bought") - F.col("sold")).cast(
        "decimal(20,4)"
    )
    return periods.filter(all_not_null("previous_date")).withColumn(
        "net_deposit", net_deposit
    )
