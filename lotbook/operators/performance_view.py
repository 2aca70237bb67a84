"""Spark SQL definition of the performance view, stored in the catalog for reporting tools."""

from datetime import date

from lotbook.functions.text import (
    canonicalize_sql,
    is_blank_sql,
    matches_name_sql,
    sql_string,
)
from lotbook.operators import rules
from lotbook.operators.rules import to_select_list
from lotbook.operators.trades import SELL, TRADE_TYPES
from lotbook.schemas import LOT_KEY


def build_performance_query(
    portfolio: str, prices: str, account: str | None, benchmark: str, as_of: date | None
) -> str:
    """Build a query that returns one row of metrics per symbol. Text in the input tables need not be normalized.

    If ``account`` is None, all rows form one portfolio and lots with the same key are merged across accounts.
    If ``as_of`` is None, holding periods run to the date on which the view is queried.

    Lots and sales are scanned separately, which is cheaper than passing the sale totals through the lot shuffle.
    Lots without a symbol never match a sale, so their shares are summed directly, with a filter pushed down to Parquet.

    The join key between lots and prices includes the symbol's hash; see ``lotbook.operators.keyed.lookup_join`` for why.
    The two scalar subqueries are in the shorter plan branches, so they run concurrently with the lot aggregation.
    """
    account_filter = "TRUE" if account is None else matches_name_sql("account", account)
    valuation_date = (
        "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"
    )
    lot_key = ", ".join(LOT_KEY)
    return f"""
        WITH movements AS (
            SELECT {canonicalize_sql("symbol")} AS symbol, purchase_date, purchase_price, shares,
                sell_date, sell_price, lower(trim(transaction_type)) = {sql_string(SELL)} AS is_sale,
                {is_blank_sql("symbol")} AS is_unnamed
            FROM {portfolio}
            WHERE {account_filter}
                AND lower(trim(transaction_type)) IN ({", ".join(map(sql_string, TRADE_TYPES))})
        ),
        levels AS (
            SELECT bar_date, max_by(adj_close, prices_id) AS level
            FROM {prices} WHERE {matches_name_sql("symbol", benchmark)} GROUP BY bar_date
        ),
        last_day AS (SELECT max(bar_date) AS bar_date FROM {prices}),
        marks AS (
            SELECT {canonicalize_sql("symbol")} AS marked, TRUE AS has_bars,
                max_by(adj_close, struct(bar_date, prices_id)) AS recent_price,
                (SELECT max(level) FROM last_day JOIN levels USING (bar_date)) AS benchmark_now
            FROM {prices} GROUP BY marked
        ),
        lots AS (
            SELECT *, {to_select_list(rules.LOT_BALANCES)}, {valuation_date} AS as_of
            FROM (SELECT {lot_key}, {to_select_list(rules.LOT_SUMS)} FROM movements GROUP BY {lot_key})
        ),
        valued_lots AS (
            SELECT /*+ BROADCAST(bought) */ *, {to_select_list(rules.LOT_VALUES)}
            FROM lots
            LEFT JOIN levels AS bought (purchase_date, benchmark_bought) USING (purchase_date)
            LEFT JOIN marks ON xxhash64(symbol) = xxhash64(marked) AND symbol = marked
        ),
        valued_sales AS (
            SELECT /*+ BROADCAST(bought, sold) */ *, {to_select_list(rules.SALE_VALUES)},
                (SELECT sum(shares) FROM movements WHERE is_unnamed AND NOT is_sale) AS unnamed_shares
            FROM movements
            LEFT JOIN levels AS bought (purchase_date, benchmark_bought) USING (purchase_date)
            LEFT JOIN levels AS sold (sell_date, benchmark_sold) USING (sell_date)
            WHERE is_sale
        ),
        lot_sums AS (SELECT symbol, {to_select_list(rules.HOLDING_SUMS)} FROM valued_lots GROUP BY symbol),
        sale_sums AS (
            SELECT symbol, {to_select_list(rules.SALE_SUMS)}, max(unnamed_shares) AS unnamed_shares
            FROM valued_sales GROUP BY symbol
        ),
        totals AS (SELECT *, {to_select_list(rules.HOLDING_TOTALS)} FROM lot_sums FULL JOIN sale_sums USING (symbol))
        SELECT {", ".join(rules.METRIC_COLUMNS)} FROM totals WHERE {rules.IS_REPORTED}
    """
