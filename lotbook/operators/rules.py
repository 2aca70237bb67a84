"""Accounting rules, defined as named SQL expressions over the columns of the previous step.

The rules are SQL strings so that the DataFrame operators and the catalog view, which must be stored
as text, share the same definitions. All arithmetic is decimal. Casts round half away from zero,
quotients are rounded to six decimal places before further use, and division by zero returns null.

In addition to the ledger columns, the rules require ``is_sale``; the benchmark level on the
purchase date (``benchmark_bought``), on the sell date (``benchmark_sold``) and at present
(``benchmark_now``); the symbol's ``recent_price``; and the valuation date ``as_of``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotbook.functions.dates import DAYS_PER_YEAR
from lotbook.schemas import LOT_KEY, MONEY, SHARE_COUNT

Rules = dict[str, str]


def columns(*groups: Rules) -> list[Column]:
    """Convert rules to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{rule} AS {name}") for group in groups for name, rule in group.items()
    ]


def to_select_list(*groups: Rules) -> str:
    """Render rules as a SQL select list."""
    return ", ".join(
        f"{rule} AS {name}" for group in groups for name, rule in group.items()
    )


def _cast_money(amount: str) -> str:
    return f"CAST({amount} AS {MONEY.simpleString()})"


def _cast_shares(count: str) -> str:
    return f"CAST({count} AS {SHARE_COUNT.simpleString()})"


def _safe_divide(dividend: str, divisor: str) -> str:
    # Spark reduces the result's scale as the dividend's precision grows; decimal(26,6) leaves a scale of 14.
    return f"CAST(try_divide(CAST({dividend} AS decimal(26,6)), {divisor}) AS decimal(24,6))"


def _years_between(start: str, end: str) -> str:
    # Equivalent to _cast_money(_safe_divide(...)) for any two dates, but much cheaper.
    days = f"datediff({end}, {start})"
    hundredths = f"floor((rint(abs({days}) * 1e6 / {DAYS_PER_YEAR}) + 5e3) / 1e4)"
    return _cast_money(f"CAST(sign({days}) * {hundredths} AS int) * 0.01")


def _benchmark_gain(cost_basis: str, end_level: str) -> str:
    return _safe_divide(
        f"{cost_basis} * ({end_level} - benchmark_bought)", "benchmark_bought"
    )


def _value_if(condition: str, value: str) -> str:
    return f"IF({condition}, {value}, NULL)"


_HAS_LOT_KEY = " AND ".join(f"{key_col} IS NOT NULL" for key_col in LOT_KEY)

SALE_VALUES: Rules = {
    "real_cost_basis": _cast_money("shares * purchase_price"),
    "real_returns": _cast_money("shares * sell_price"),
    "real_years_held": _years_between("purchase_date", "sell_date"),
}

# Aggregates over a holding's sales, including those that match no lot.
SALE_SUMS: Rules = {
    "sales": "count(*)",
    "sale_shares": "sum(shares)",
    "sale_basis": "sum(real_cost_basis)",
    "sale_proceeds": "sum(real_returns)",
    "sale_benchmark_gain": f"sum({_benchmark_gain('real_cost_basis', 'benchmark_sold')})",
    "sale_share_years": "sum(shares * real_years_held)",
}

REALIZED_TOTALS: Rules = {
    "sold_shares": _cast_shares("sale_shares"),
    "tot_real_cost_basis": _cast_money("sale_basis"),
    "tot_real_pl": _cast_money(f"{_cast_money('sale_proceeds')} - tot_real_cost_basis"),
    "tot_real_sp_pl": _cast_money("sale_benchmark_gain"),
    "avg_real_yrs_held": _cast_money(_safe_divide("sale_share_years", "sold_shares")),
}

# Aggregates over ledger rows grouped by lot key. A sale with a null key column matches no lot.
LOT_SUMS: Rules = {
    "is_lot": "bool_or(NOT is_sale)",
    "shares_purchased": _cast_shares(f"sum({_value_if('NOT is_sale', 'shares')})"),
    "shares_sold": _value_if(
        _HAS_LOT_KEY, _cast_shares(f"sum({_value_if('is_sale', 'shares')})")
    ),
}

LOT_BALANCES: Rules = {
    "current_shares": _cast_shares("shares_purchased - zeroifnull(shares_sold)"),
    "unr_cost_basis": _cast_money("current_shares * purchase_price"),
    "real_cost_basis": _cast_money("zeroifnull(shares_sold) * purchase_price"),
    "total_cost_basis": _cast_money("unr_cost_basis + real_cost_basis"),
}

LOT_AGE: Rules = {
    "unr_years_held": _value_if(
        "current_shares > 0", _years_between("purchase_date", "as_of")
    )
}

# P&L uses the purchase price rounded to cents, whereas cost basis uses the exact price.
LOT_PROFIT: Rules = {
    "tot_unr_pl": _cast_money(
        "(recent_price - round(purchase_price, 2)) * current_shares"
    )
}

# Rounded to cents per lot, whereas the benchmark gain on sales is rounded only after summing.
LOT_BENCHMARK_PROFIT: Rules = {
    "unr_sp500_pl": _cast_money(_benchmark_gain("unr_cost_basis", "benchmark_now"))
}

LOT_VALUES: Rules = {**LOT_AGE, **LOT_PROFIT, **LOT_BENCHMARK_PROFIT}

# Aggregates over a holding's lots.
HOLDING_SUMS: Rules = {
    "is_priced": "count(has_bars) > 0",
    "held_shares": _cast_shares("sum(current_shares)"),
    "held_basis": "sum(unr_cost_basis)",
    "held_profit": "sum(tot_unr_pl)",
    "held_benchmark_gain": "sum(unr_sp500_pl)",
    "held_share_years": "sum(current_shares * unr_years_held)",
    "recent_price": "max(recent_price)",
}

UNREALIZED_TOTALS: Rules = {
    "current_shares": _value_if("is_open", "held_shares"),
    "tot_unr_cost_basis": _value_if("is_open", _cast_money("held_basis")),
    "tot_unr_pl": _value_if("is_open", _cast_money("held_profit")),
    "tot_unr_sp_pl": _value_if("is_open", _cast_money("held_benchmark_gain")),
    "avg_unr_yrs_held": _cast_money(_safe_divide("held_share_years", "held_shares")),
}

# Derived from a holding's lot and sale aggregates, either of which may be null. Oversold holdings count as open.
HOLDING_TOTALS: Rules = {
    "is_open": "zeroifnull(held_shares) <> 0",
    **UNREALIZED_TOTALS,
    **REALIZED_TOTALS,
    "tot_cost_basis": _cast_money(
        "IF(is_open, tot_unr_cost_basis + zeroifnull(tot_real_cost_basis), tot_real_cost_basis)"
    ),
}

# An open holding is reported only if it has bars. Shares without a symbol (``unnamed_shares``)
# could belong to any holding, so no closed holdings are reported while such shares are held.
IS_REPORTED = "symbol IS NOT NULL AND IF(is_open, is_priced, sales > 0 AND zeroifnull(unnamed_shares) = 0)"

# The columns of the performance view, in the order in which reports expect them.
METRIC_COLUMNS = [
    "symbol",
    "current_shares",
    "tot_unr_cost_basis",
    "tot_real_cost_basis",
    "tot_cost_basis",
    "tot_unr_pl",
    "tot_unr_sp_pl",
    "avg_unr_yrs_held",
    "tot_real_pl",
    "tot_real_sp_pl",
    "avg_real_yrs_held",
]
