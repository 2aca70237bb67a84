"""Test hand-calculated results on small synthetic ledgers for jobs otherwise only checked against SQL."""

from datetime import date

import pytest

from lotbook.jobs import JOBS
from tests.compare import assert_rows
from tests.rows import INDEX, bar, buy, create_df, sell, write_tables

LOT = buy("X", "2021-01-04", 10, 100)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_tables(tmp_path, **tables))


def test_wash_sale_counts_other_lots_within_thirty_days(run):
    other_lots = [
        buy("X", day, 2, 90) for day in ("2021-01-04", "2021-02-13", "2021-02-14")
    ]
    wash_sales_df = run(
        "wash_sales", portfolio=[LOT, sell(LOT, "2021-01-14", 10, 70), *other_lots]
    )
    assert_rows(
        wash_sales_df, [(2, "ROTH IRA", "X", date(2021, 1, 14), 300, 2, 4, 120)]
    )


def test_time_weighted_return_ignores_contributions(run):
    closes = {"2021-01-29": 100, "2021-02-26": 110, "2021-03-31": 99}
    index_levels = {"2021-01-29": 50, "2021-03-01": 60}
    prices = [
        bar(symbol, *quote)
        for symbol, series in (("X", closes), (INDEX, index_levels))
        for quote in series.items()
    ]
    returns_df = run(
        "time_weighted_return",
        portfolio=[LOT, buy("X", "2021-02-28", 90, 110)],
        prices=prices,
    )
    assert_rows(returns_df, [("ROTH IRA", 2021, 11, 1.1 * 0.9, 1.2)])


def test_drawdown_spans_last_peak_to_first_trough(run):
    closes = [100, 120, 110, 120, 90, 90, 119, 120, 100]
    prices = [
        *(bar("X", date(2021, 3, day), close) for day, close in enumerate(closes, 1)),
        bar("Y", "2021-03-01", 1),
    ]
    expected = [
        ("X", 0.25, date(2021, 3, 4), date(2021, 3, 5), date(2021, 3, 8)),
        ("Y", 0.0, None, None, None),
    ]
    assert_rows(run("max_drawdown", prices=prices), expected)


def test_holding_period_ends_only_if_position_is_closed_at_end_of_day(run):
    same_day_trades = [sell(LOT, "2021-02-01", 10, 1), buy("X", "2021-02-01", 12, 1)]
    oversold_trades = [sell(LOT, "2021-03-01", 13, 1), buy("X", "2021-04-01", 3, 1)]
    periods_df = run(
        "holding_spells", portfolio=[LOT, *same_day_trades, *oversold_trades]
    )
    expected = [
        (1, date(2021, 1, 4), date(2021, 3, 1), 12, 4),
        (2, date(2021, 4, 1), None, 2, 1),
    ]
    assert_rows(periods_df.drop("account", "symbol"), expected)


def test_orphan_sale_suggests_nearest_lot_by_date_then_price(run):
    lots = [LOT, buy("X", "2021-01-06", 1, 103), buy("X", "2021-01-07", 1, 102)]
    referenced_lots = [
        LOT,
        buy("X", "2021-01-05", 1, 102),
        buy("Y", "2021-01-04", 1, 1),
    ]
    sales = [sell(lot, "2021-02-01", 1, 1) for lot in referenced_lots]
    orphans_df = run("orphan_sales", portfolio=lots + sales).select(
        "trade_id", "suggested_date", "suggested_price"
    )
    assert_rows(orphans_df, [(5, date(2021, 1, 6), 103), (6, None, None)])


def test_dividend_uses_shares_held_before_ex_date(run):
    prices = [bar("X", "2021-03-01", 100, adj_close=98), bar("X", "2021-03-02", 98)]
    trades = [LOT, buy("X", "2021-03-02", 0.2, 98, kind="reinvestment")]
    dividends_df = run("dividend_reconciliation", portfolio=trades, prices=prices)
    assert_rows(
        dividends_df, [("ROTH IRA", "X", date(2021, 3, 2), 10, 2.0, 20.0, 19.6)]
    )


def test_value_at_risk_over_21_days_is_second_largest_daily_loss(run):
    closes = [250, 200, 100, 90, *[100] * 17]
    prices = [
        bar(symbol, date(2021, 3, day), close)
        for symbol in ("X", INDEX)
        for day, close in enumerate(closes, 1)
    ]
    assert_rows(
        run("account_value_at_risk", portfolio=[LOT], prices=prices),
        [("ROTH IRA", 1000, 200.0, 350.0)],
    )


def test_cash_change_not_explained_by_trades_is_treated_as_deposit(run):
    balances = [
        ("2021-01-01", 500),
        ("2021-01-04", 0),
        ("2021-01-04", 100),
        ("2021-02-01", 150),
    ]
    cash = [
        {"account": "roth ira", "cash_date": day, "cash_amount": amount}
        for day, amount in balances
    ]
    trades = [
        LOT,
        sell(LOT, "2021-01-05", 2, 110),
        buy("X", "2021-01-06", 1, 9, kind="reinvestment"),
    ]
    periods_df = run(
        "cash_reconciliation",
        portfolio=[*trades, buy("X", "2021-01-01", 1, 7)],
        cash=cash,
    )
    assert_rows(
        [row[3:] for row in periods_df.collect()],
        [(-400, 1, 1000, 0, 600), (50, 1, 0, 220, -170)],
    )


def test_corrected_trade_is_reported_as_removed_and_added(spark, tmp_path, run):
    other_trade = buy("Y", "2021-01-04", 1, None)
    export_df = create_df(
        spark,
        "portfolio",
        [{**LOT, "shares": 11}, {**other_trade, "symbol": " y"}, LOT, {}],
    )
    export_df.drop("trade_id").write.parquet(str(tmp_path / "ledger_export.parquet"))
    changes_df = run("detect_ledger_changes", portfolio=[LOT, LOT, other_trade])
    expected = [("BUY", 10, 2, 1, "removed"), ("BUY", 11, 0, 1, "added")]
    assert_rows(
        changes_df.select("transaction_type", "shares", *changes_df.columns[8:]),
        expected,
    )


def test_jobs_handle_bar_on_max_date(run):
    days = ["2021-01-04", "2021-01-05", "2021-01-07", "9999-12-31"]
    prices = [
        *(bar(INDEX, day, 10 * n) for n, day in enumerate(days, 1)),
        bar("X", days[0], 5),
        bar("X", days[3], 6),
    ]
    gaps_df = run(
        "price_gaps", prices=prices, portfolio=[LOT, sell(LOT, "2021-01-06", 4, 1)]
    )
    assert_rows(gaps_df, [("X", date(2021, 1, 5), date(2021, 1, 7), 2)])
    assert_rows(run("benchmark_gain_nearest_day"), [("ROTH IRA", "X", 1800, 400)])
    assert_rows(run("sale_timing"), [(2, 1, 5, 5, date(2021, 1, 4), 16)])
