"""Test lot accounting against hand-computed cases, and the catalog view against the DataFrame operators."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotbook import Settings, crosscheck
from lotbook.operators import rules
from lotbook.operators.performance_view import build_performance_query
from lotbook.plans import performance
from tests.compare import assert_rows, connect_duckdb
from tests.rows import INDEX, bar, buy, create_df, sell, write_tables

BOUGHT = "2020-02-03"
NO_BAR = "2020-02-08"
ZERO_BAR = "2020-02-10"
SOLD = "2021-02-03"
LAST = "2022-01-31"

PRICES = [
    bar(INDEX, BOUGHT, 999),
    bar(" ^gspc", BOUGHT, 1000),
    bar(INDEX, ZERO_BAR, 0),
    bar(INDEX, SOLD, 1500),
    bar(INDEX, "2021-06-01", 1999.2),
    bar(INDEX, LAST, 2000),
    bar("X", SOLD, 9),
    bar("X", LAST, 2),
    bar("X", None, 7),
]
LOT = buy("X", BOUGHT, 10, 1)
SMALL_GAINS = [buy("X", "2021-06-01", 1, price) for price in (10, 10.001, 10.002)]

# Each case is the complete ledger for one account.
CASES = {
    "partly sold": [LOT, sell(LOT, SOLD, 4, 3)],
    "sold out": [LOT, sell(LOT, SOLD, 10, 3)],
    "unpriced": [{**LOT, "symbol": "Y"}, sell({**LOT, "symbol": "Y"}, SOLD, 4, 3)],
    "fraction of a cent": [buy("X", BOUGHT, 100, 1.0049)],
    "half cents": [buy("X", BOUGHT, 1, 1.005), buy(INDEX, BOUGHT, -1, 1.005)],
    "small gains held": SMALL_GAINS,
    "small gains sold": [
        *SMALL_GAINS,
        *[sell(lot, LAST, 1, 10) for lot in SMALL_GAINS],
    ],
    "day without a bar": [LOT, buy("X", NO_BAR, 10, 1)],
    "zero level": [buy("X", ZERO_BAR, 10, 1)],
    "unnamed shares": [LOT, sell(LOT, SOLD, 10, 3), buy(" ", BOUGHT, 1, 1)],
    "oversold": [LOT, sell(LOT, SOLD, 13, 3)],
    "orphan sale": [LOT, sell({**LOT, "purchase_price": 1.5}, SOLD, 4, 3)],
    "lot without a price": [
        buy("X", BOUGHT, 5, None),
        sell(buy("X", BOUGHT, 5, None), SOLD, 5, 3),
    ],
    "sales that cancel": [LOT, sell(LOT, SOLD, 4, 3), sell(LOT, LAST, -4, 3)],
    "o'brien \\ ${x}": [
        LOT,
        {**LOT, "transaction_type": " Reinvestment", "symbol": "x "},
    ],
}


def to_decimals(*amounts: str | None) -> tuple:
    return tuple(None if amount is None else Decimal(amount) for amount in amounts)


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    ledger = [
        {**row, "account": account} for account, rows in CASES.items() for row in rows
    ]
    return write_tables(
        tmp_path_factory.mktemp("cases"), portfolio=ledger, prices=PRICES
    )


@pytest.fixture(scope="module")
def metrics(spark, cases_dir):
    rows = performance.portfolio_metrics_by_account(spark, cases_dir).collect()
    return {(row.account.lower(), row.symbol): row for row in rows}


def test_open_holding_has_realized_and_unrealized_profit(metrics):
    assert metrics["partly sold", "X"][2:] == to_decimals(
        "6", "6", "4", "10", "6", "6", "2", "8", "2", "1"
    )


def test_closed_holding_has_null_unrealized_metrics(metrics):
    assert metrics["sold out", "X"][2:] == to_decimals(
        None, None, "10", "10", None, None, None, "20", "5", "1"
    )


def test_excludes_open_holding_without_prices(metrics):
    assert ("unpriced", "Y") not in metrics


def test_cost_basis_uses_exact_price_and_profit_uses_rounded_price(metrics):
    row = metrics["fraction of a cent", "X"]
    assert (row.tot_unr_cost_basis, row.tot_unr_pl) == to_decimals("100.49", "100.00")


def test_half_cents_round_away_from_zero(metrics):
    assert tuple(
        metrics["half cents", symbol].tot_unr_cost_basis for symbol in ("X", INDEX)
    ) == to_decimals("1.01", "-1.01")


def test_benchmark_gain_rounds_per_open_lot_but_after_summing_sales(metrics):
    assert metrics["small gains held", "X"].tot_unr_sp_pl == 0
    assert metrics["small gains sold", "X"].tot_real_sp_pl == Decimal("0.01")


def test_lot_without_benchmark_level_is_excluded_only_from_benchmark_gain(metrics):
    row = metrics["day without a bar", "X"]
    assert (row.tot_unr_cost_basis, row.tot_unr_sp_pl) == to_decimals("20", "10")


def test_division_by_zero_returns_null(metrics):
    assert metrics["zero level", "X"].tot_unr_sp_pl is None
    assert metrics["sales that cancel", "X"].avg_real_yrs_held is None


def test_shares_without_symbol_exclude_closed_holdings_only_in_same_account(metrics):
    assert [key for key in metrics if key[0] == "unnamed shares"] == []
    assert ("sold out", "X") in metrics


def test_oversold_holding_is_open_with_null_holding_period(metrics):
    row = metrics["oversold", "X"]
    assert (row.current_shares, row.avg_unr_yrs_held) == to_decimals("-3", None)


def test_unmatched_sale_realizes_profit_without_reducing_shares(metrics):
    row = metrics["orphan sale", "X"]
    assert (row.current_shares, row.tot_real_pl) == to_decimals("10", "6")


def test_null_in_lot_key_never_matches(metrics):
    row = metrics["lot without a price", "X"]
    assert (
        row.current_shares,
        row.tot_unr_cost_basis,
        row.tot_cost_basis,
    ) == to_decimals("5", None, None)


def test_view_handles_special_characters_in_account_and_matches_operators(
    spark, cases_dir, metrics
):
    view_df = performance.portfolio_metrics(
        spark, cases_dir, Settings(account=" O'Brien \\ ${x}")
    )
    assert_rows(view_df, [metrics["o'brien \\ ${x}", "X"][1:]])


def test_view_uses_configured_benchmark_and_valuation_date(spark, tmp_path):
    prices = [*PRICES, bar("OTHER", BOUGHT, 10), bar("OTHER", LAST, 30)]
    input_dir = write_tables(tmp_path, portfolio=[LOT], prices=prices)
    settings = Settings(benchmark="other", valuation_date=date(2030, 2, 3))
    (row,) = performance.portfolio_metrics(spark, input_dir, settings).collect()
    assert (row.tot_unr_sp_pl, row.avg_unr_yrs_held) == to_decimals("20", "10")


def test_view_valuation_date_defaults_to_current_date(spark):
    query = build_performance_query("{portfolio}", "{prices}", None, INDEX, None)
    ledger = [buy("X", date.today() - timedelta(days=365), 1, 1)]
    view_df = spark.sql(
        query,
        portfolio=create_df(spark, "portfolio", ledger),
        prices=create_df(spark, "prices", PRICES),
    )
    assert_rows(view_df.select("avg_unr_yrs_held"), [(1,)])


def test_current_benchmark_level_is_null_when_another_symbol_has_later_bar(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, portfolio=[LOT], prices=[*PRICES, bar(None, "2022-02-01", 1)]
    )
    (row,) = performance.portfolio_metrics(spark, input_dir).collect()
    assert (row.tot_unr_pl, row.tot_unr_sp_pl) == to_decimals("10", None)


def test_combined_view_merges_lots_across_accounts(spark, tmp_path):
    ledger = [
        LOT,
        {**LOT, "account": None},
        sell({**LOT, "account": "other"}, SOLD, 15, 3),
    ]
    input_dir = write_tables(tmp_path, portfolio=ledger, prices=PRICES)
    (row,) = performance.portfolio_metrics_all_accounts(spark, input_dir).collect()
    assert row.current_shares == 5


def test_years_held_matches_exact_quotient_for_all_date_spans(spark):
    days_df = spark.range(-3_652_058, 3_652_059).select(
        F.col("id").cast("int").alias("days")
    )
    sales_df = days_df.withColumns(
        {
            "purchase_date": F.lit(date(1970, 1, 1)),
            "sell_date": F.date_from_unix_date("days"),
        }
    )
    expected_expr = "sign(days) * (((abs(days) * 20000000000 + 3652425) div 7304850 + 5000) div 10000)"
    assert (
        sales_df.filter(
            f"{rules.SALE_VALUES['real_years_held']} * 100 <> {expected_expr}"
        ).count()
        == 0
    )


def test_quarterly_snapshots_match_point_in_time_view(spark, data_dir):
    snapshots = performance.portfolio_metrics_by_quarter(spark, data_dir).collect()
    with connect_duckdb(data_dir) as conn:
        conn.execute(
            "ALTER VIEW portfolio RENAME TO all_trades; ALTER VIEW prices RENAME TO all_prices"
        )
        for as_of in Settings().quarter_ends(performance.BACKFILL_QUARTERS):
            trade_date_expr = (
                "if(lower(trim(transaction_type)) = 'sell', sell_date, purchase_date)"
            )
            conn.sql(
                f"FROM all_trades WHERE {trade_date_expr} <= '{as_of}'"
            ).create_view("portfolio")
            conn.sql(f"FROM all_prices WHERE bar_date <= '{as_of}'").create_view(
                "prices"
            )
            expected = conn.sql(
                crosscheck.build_statement("portfolio_metrics").replace(
                    "2022-02-01", str(as_of)
                )
            )
            assert_rows(
                [row[1:] for row in snapshots if row.as_of == as_of],
                expected.fetchall(),
            )


def test_rerunning_quarters_overwrites_only_their_snapshots(spark, tmp_path, kept):
    prices = [bar("X", BOUGHT, 2)]
    initial_dir = write_tables(tmp_path / "first", portfolio=[LOT], prices=prices)
    performance.portfolio_metrics_by_quarter(spark, initial_dir, kept, quarters=4)

    corrected_dir = write_tables(
        tmp_path / "corrected", portfolio=[buy("X", "2021-08-02", 7, 1)], prices=prices
    )
    rerun_settings = replace(kept, valuation_date=date(2021, 10, 1))
    snapshots_df = performance.portfolio_metrics_by_quarter(
        spark, corrected_dir, rerun_settings, quarters=2
    )
    expected = [
        (date(2021, 3, 31), 10),
        (date(2021, 9, 30), 7),
        (date(2021, 12, 31), 10),
    ]
    assert_rows(snapshots_df.select("as_of", "current_shares"), expected)
