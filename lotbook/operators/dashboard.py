"""Calculated columns and measures for the performance report."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import round_to_cents, money_sum, coalesce_zero
from lotbook.operators.cash import latest_balances, monthly_balances
from lotbook.operators.holdings_reports import with_total_profit
from lotbook.operators.trades import REINVESTMENT, is_type, trade_amount
from lotbook.operators.valuation import (
    compute_month_end_values,
    compute_shadow_portfolio,
)

# Measures that can be summed across holdings. Ratios are derived from them for each report line.
ADDITIVE_COLUMNS = [
    "market_value",
    "cost_basis",
    "unrealized_pl",
    "realized_pl",
    "total_pl",
    "benchmark_pl",
    "excess_pl",
    "dividends",
]


def _build_holding_lines(metrics: DataFrame, trades: DataFrame) -> DataFrame:
    reinvestments = trades.filter(is_type(REINVESTMENT)).groupBy("symbol")
    dividends = reinvestments.agg(
        money_sum(round_to_cents(trade_amount())).alias("dividends")
    )
    holdings = with_total_profit(metrics.join(dividends, "symbol", "left"))
    unrealized_cost_years = coalesce_zero(
        F.col("tot_unr_cost_basis") * F.col("avg_unr_yrs_held")
    )
    realized_cost_years = coalesce_zero(
        F.col("tot_real_cost_basis") * F.col("avg_real_yrs_held")
    )
    return holdings.withColumns(
        {
            "section": F.when(F.col("current_shares").isNull(), "closed").otherwise(
                "open"
            ),
            "cost_basis": F.col("tot_cost_basis"),
            "unrealized_pl": F.col("tot_unr_pl"),
            "realized_pl": F.col("tot_real_pl"),
            "cost_years": (unrealized_cost_years + realized_cost_years).cast("double"),
        }
    ).select("section", "symbol", *ADDITIVE_COLUMNS, "cost_years")


def _ratio_to_cost_basis(amount_column: str) -> Column:
    return F.when(
        F.col("cost_basis") > 0,
        F.col(amount_column).cast("double") / F.col("cost_basis"),
    )


def compute_report_amounts(
    metrics: DataFrame, trades: DataFrame, cash: DataFrame
) -> DataFrame:
    """Compute report amounts per holding, with section subtotals and a grand total.

    ``metrics`` contains the reported holdings of the account that ``trades`` and ``cash`` belong to.
    The sections are ``open``, ``closed`` and ``cash``.
    """
    balances = latest_balances(cash).select(
        F.lit("cash").alias("section"),
        round_to_cents(F.col("cash_amount")).alias("market_value"),
    )
    line_type = F.element_at(
        F.lit(["holding", "section", "total"]), F.bit_count(F.grouping_id()) + 1
    )
    return (
        _build_holding_lines(metrics, trades)
        .unionByName(balances, allowMissingColumns=True)
        .rollup("section", "symbol")
        .agg(
            line_type.alias("line"),
            *[money_sum(name).alias(name) for name in ADDITIVE_COLUMNS],
            F.sum("cost_years").alias("cost_years"),
        )
        .filter((F.col("line") != "holding") | F.col("symbol").isNotNull())
    )


def with_report_metrics(amounts: DataFrame) -> DataFrame:
    """Add portfolio weight, returns on cost, cost-weighted years held and annualized return to each report line."""
    total_value = (
        amounts.filter(F.col("line") == "total").select("market_value").scalar()
    )
    total_return = _ratio_to_cost_basis("total_pl")
    years_held = _ratio_to_cost_basis("cost_years")
    # Annualizing a return earned in less than a year would overstate it.
    annualized_return = F.when(
        (years_held >= 1) & (total_return > -1),
        F.pow(1 + total_return, 1 / years_held) - 1,
    )
    return amounts.select(
        "line",
        "section",
        "symbol",
        *ADDITIVE_COLUMNS,
        F.try_divide(F.col("market_value").cast("double"), total_value).alias("weight"),
        total_return.alias("total_return"),
        _ratio_to_cost_basis("benchmark_pl").alias("benchmark_return"),
        years_held.alias("years_held"),
        annualized_return.alias("yearly_return"),
    )


def value_history(
    trades: DataFrame,
    cash: DataFrame,
    prices: DataFrame,
    benchmark: str,
    end_date: date,
) -> DataFrame:
    """Build the report's chart data: month-end holdings value, cash, net invested and benchmark portfolio value."""
    join_keys = ["account", "month_end"]
    market_value = round_to_cents(coalesce_zero("market_value"))
    cash_amount = round_to_cents(coalesce_zero("closing_balance"))
    benchmark_value = round_to_cents(F.col("shadow_value"))
    return (
        compute_month_end_values(trades, prices, end_date)
        .join(compute_shadow_portfolio(trades, prices, benchmark, end_date), join_keys)
        .join(monthly_balances(cash, end_date), join_keys, "full")
        .select(
            "month_end",
            market_value.alias("market_value"),
            cash_amount.alias("cash_amount"),
            round_to_cents(market_value + cash_amount).alias("total_value"),
            round_to_cents(coalesce_zero("net_invested")).alias("net_invested"),
            benchmark_value.alias("benchmark_value"),
            round_to_cents(market_value - benchmark_value).alias("lead_over_benchmark"),
        )
    )
