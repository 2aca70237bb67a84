"""Test solver jobs against simple, brute-force reference implementations."""

from collections import defaultdict
from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from lotbook.operators import similarity
from lotbook.plans import market, patterns, valuation
from tests.compare import assert_rows, run_reference_query
from tests.rows import INDEX, bar, buy, write_tables

YEAR_END = date(2021, 12, 31)


def solve_growth_by_bisection(cash_flows: dict, closing_value: float) -> float | None:
    def residual(growth: float) -> float:
        future_values = (
            float(flow) * growth ** ((YEAR_END - day).days / 365.2425)
            for day, flow in cash_flows.items()
        )
        return sum(future_values) - closing_value

    low, high = 0.01, 100.0
    if not (residual(low) < -0.01 and residual(high) > 0.01):
        return None
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (middle, high) if residual(middle) < 0 else (low, middle)
    return low


def test_money_weighted_return_matches_bisection(spark, data_dir):
    cash_flows = defaultdict(lambda: defaultdict(int))
    for trade in run_reference_query(data_dir, "complete_trades"):
        if trade["trade_date"] <= YEAR_END:
            cash_flows[trade["account"]][trade["trade_date"]] += trade["flow"]
    expected = [
        (
            row["account"],
            row["market_value"],
            solve_growth_by_bisection(
                cash_flows[row["account"]], float(row["market_value"])
            ),
        )
        for row in run_reference_query(data_dir, "month_end_account_values")
        if row["month_end"] == YEAR_END
    ]
    assert_rows(valuation.money_weighted_return(spark, data_dir), expected)


def test_account_with_only_reinvestments_has_null_return(spark, tmp_path):
    ledger = [buy("X", "2021-01-04", 1, 5, kind="reinvestment")]
    data_dir = write_tables(
        tmp_path, portfolio=ledger, prices=[bar("X", "2021-06-01", 6)]
    )
    assert_rows(
        valuation.money_weighted_return(spark, data_dir), [("ROTH IRA", 6, None)]
    )


def assert_minimum_variance(spark, data_dir: str) -> pd.DataFrame:
    """Assert that the computed minimum-variance weights are optimal and return them.

    Weights are optimal if and only if no holding has a lower marginal variance than those with positive weight.
    """
    result = market.minimum_variance_weights(spark, data_dir).toPandas()
    betas = {
        row["symbol"]: row["beta"]
        for row in run_reference_query(data_dir, "benchmark_beta")
        if row["beta"] is not None
    }
    holding_keys = [
        (row["account"], row["symbol"])
        for row in run_reference_query(data_dir, "allocation_weights")
    ]
    assert_rows(
        result[["account", "symbol"]].to_numpy(),
        [holding for holding in holding_keys if holding[1] in betas],
    )

    paired_returns = pd.DataFrame(run_reference_query(data_dir, "paired_returns"))
    residual_variance = (
        (paired_returns.own - paired_returns.symbol.map(betas) * paired_returns.market)
        .groupby(paired_returns.symbol)
        .var()
        .clip(1e-6)
    )
    market_variance = pd.DataFrame(
        run_reference_query(data_dir, "index_returns")
    ).daily_return.var()
    for _, holdings in result.groupby("account"):
        beta = holdings.symbol.map(betas).to_numpy()
        weights = holdings.weight.to_numpy()
        marginal_variance = (
            market_variance * np.outer(beta, beta)
            + np.diag(residual_variance[holdings.symbol])
        ) @ weights
        variance = weights @ marginal_variance
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
        assert holdings.daily_variance.to_numpy() == pytest.approx(variance, rel=1e-8)
        assert marginal_variance.min() >= variance * (1 - 1e-8)
    return result


def test_minimum_variance_weights_are_optimal(spark, data_dir):
    assert len(assert_minimum_variance(spark, data_dir))


def test_minimum_variance_drops_extreme_betas_of_either_sign(spark, tmp_path):
    rng = np.random.default_rng(0)
    betas = {INDEX: 1, "A": 0.5, "B": 3, "C": -0.5, "D": -3}
    market_returns = rng.normal(0, 0.01, 60)
    days = pd.date_range("2021-01-01", periods=60).date
    prices = [
        bar(symbol, day, round(price, 4))
        for symbol, beta in betas.items()
        for day, price in zip(
            days,
            100 * np.cumprod(1 + beta * market_returns + rng.normal(0, 0.001, 60)),
            strict=True,
        )
    ]
    ledger = [
        buy(symbol, days[0], 1, 1, account)
        for account in ("AB", "CD", "ABCD", "D")
        for symbol in account
    ]
    result = assert_minimum_variance(
        spark, write_tables(tmp_path, portfolio=ledger, prices=prices)
    )
    assert_rows(
        result[result.weight == 0][["account", "symbol"]].to_numpy(),
        [("AB", "B"), ("CD", "D")],
    )


def assert_all_similar_pairs_found(spark, data_dir: str) -> None:
    symbols_by_account = defaultdict(set)
    for row in run_reference_query(data_dir, "purchase_rows"):
        if row["account"] and row["symbol"]:
            symbols_by_account[row["account"]].add(row["symbol"])
    eligible_accounts = sorted(
        (account, symbols)
        for account, symbols in symbols_by_account.items()
        if len(symbols) >= 5
    )
    expected = [
        (
            account_a,
            account_b,
            len(symbols_a & symbols_b),
            len(symbols_a & symbols_b) / len(symbols_a | symbols_b),
        )
        for (account_a, symbols_a), (account_b, symbols_b) in combinations(
            eligible_accounts, 2
        )
        if 10 * len(symbols_a & symbols_b) >= 7 * len(symbols_a | symbols_b)
    ]
    assert expected
    assert_rows(patterns.similar_accounts(spark, data_dir), expected)


def test_similar_accounts_match_brute_force(spark, data_dir):
    assert_all_similar_pairs_found(spark, data_dir)


def test_similar_accounts_with_duplicate_portfolios_and_skewed_symbols(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 16)
    rng = Random(0)
    portfolios = [rng.sample(range(13), rng.randint(4, 12)) for _ in range(200)] + [
        range(7)
    ] * 100
    portfolios += [rng.sample(range(300), rng.randint(200, 290)) for _ in range(12)]
    ledger = [
        buy(f"S{symbol}", "2021-01-04", 1, 1, f"account {account_id}")
        for account_id, symbols in enumerate(portfolios)
        for symbol in symbols
    ]
    assert_all_similar_pairs_found(spark, write_tables(tmp_path, portfolio=ledger))


def test_banding_limits_candidate_pairs_for_many_accounts_with_few_symbols(spark):
    rng = Random(1)
    symbol_sets = {
        frozenset(rng.sample(range(40), rng.randint(5, 12))) for _ in range(3000)
    }
    rows = [
        (str(set_id), len(symbols), [0, 0], f"S{symbol}")
        for set_id, symbols in enumerate(symbol_sets)
        for symbol in symbols
    ]
    members_df = spark.createDataFrame(
        rows, "set string, size long, bitmap array<long>, symbol string"
    )
    assert (
        similarity.find_band_collisions(members_df, patterns.MIN_SIMILARITY).count()
        < 0.02 * len(symbol_sets) ** 2 / 2
    )
