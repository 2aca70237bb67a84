"""Test sketch-based estimates against exact counts and quantiles."""

from collections import defaultdict
from math import ceil, floor

from lotbook.plans import patterns, quality
from lotbook.schemas import SCHEMAS
from tests.compare import connect_duckdb, run_reference_query
from tests.rows import write_tables


def test_profile_has_exact_row_counts_and_approximate_distinct_counts(spark, data_dir):
    profile = quality.warehouse_profile(spark, data_dir).collect()
    assert len(profile) == sum(
        len(SCHEMAS[name]) for name in ("portfolio", "cash", "prices")
    )
    with connect_duckdb(data_dir) as conn:
        for table, column, row_count, null_count, estimate in profile:
            exact = conn.sql(
                f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
            )
            *counts, distinct_count = exact.fetchall()[0]
            assert [row_count, row_count - null_count] == counts
            assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_profile_handles_empty_tables_and_columns(spark, tmp_path):
    profile = quality.warehouse_profile(
        spark, write_tables(tmp_path, cash=[{"account": ""}])
    ).collect()
    column_stats = {row[:2]: row[2:] for row in profile}
    assert column_stats["prices", "symbol"] == (0, 0, 0)
    assert column_stats["cash", "cash_date"] == (1, 1, 0)
    assert column_stats["cash", "account"] == (1, 0, 1)


def test_active_account_estimates_are_within_tolerance(spark, data_dir):
    trade_accounts = defaultdict(list)
    for trade in run_reference_query(data_dir, "complete_trades"):
        trade_accounts[
            trade["symbol"], trade["trade_date"].year * 12 + trade["trade_date"].month
        ].append(trade["account"])

    estimates = patterns.approx_active_accounts(spark, data_dir).collect()
    assert len(estimates) == len(trade_accounts)
    for row in estimates:
        month = row.month_start.year * 12 + row.month_start.month
        assert row.trades == len(trade_accounts[row.symbol, month])
        for estimate, months in ((row.accounts, 1), (row.accounts_12m, 12)):
            exact = len(
                {
                    account
                    for lag in range(months)
                    for account in trade_accounts.get((row.symbol, month - lag), [])
                }
            )
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_sale_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    returns = defaultdict(list)
    days_held = defaultdict(list)
    for sale in run_reference_query(data_dir, "complete_trades"):
        if sale["is_sale"] and sale["purchase_price"] > 0:
            for group in (sale["symbol"], None):
                returns[group].append(
                    float(sale["sell_price"] / sale["purchase_price"] - 1)
                )
                days_held[group].append(
                    (sale["sell_date"] - sale["purchase_date"]).days
                )

    estimates = patterns.approx_sale_quantiles(spark, data_dir).collect()
    assert {row.symbol: row.sale_count for row in estimates} == {
        group: len(days) for group, days in days_held.items()
    }
    for symbol, count, *quantiles in estimates:
        for estimate, prob, values in zip(
            quantiles,
            (0.05, 0.5, 0.95, 0.5),
            (returns,) * 3 + (days_held,),
            strict=True,
        ):
            rank_window = sorted(values[symbol])[
                max(floor((prob - 0.01) * count), 1)
                - 1 : ceil((prob + 0.01) * count)
                + 1
            ]
            assert rank_window[0] - 1e-9 <= estimate <= rank_window[-1] + 1e-9
