"""Test cost basis methods against sequential reference implementations and hand-calculated wash sale chains."""

from collections import Counter, defaultdict, deque
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from operator import itemgetter

import pytest

from lotbook.operators.wash_basis import assign_chains
from lotbook.plans import tax
from tests.compare import assert_rows, run_reference_query
from tests.rows import buy, sell, write_tables


def round_to_cents(amount: Decimal) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def trades_by_holding(data_dir: str) -> dict[tuple, list[dict]]:
    holdings = defaultdict(list)
    trades = run_reference_query(data_dir, "complete_trades")
    for trade in sorted(
        trades, key=lambda row: (row["trade_date"], row["is_sale"], row["trade_id"])
    ):
        holdings[trade["account"], trade["symbol"]].append(trade)
    return holdings


def test_fifo_gains_match_queue_based_reference(spark, data_dir):
    expected = []
    for holding, trades in trades_by_holding(data_dir).items():
        open_lots = deque()
        for trade in trades:
            if not trade["is_sale"]:
                open_lots.append((trade["shares"], trade["purchase_price"]))
                continue
            unmatched, cost = trade["shares"], 0
            while unmatched and open_lots:
                shares, price = open_lots.popleft()
                matched = min(shares, unmatched)
                unmatched = unmatched - matched
                cost = cost + matched * price
                if matched < shares:
                    open_lots.appendleft((shares - matched, price))
            covered = trade["shares"] - unmatched
            basis = round_to_cents(cost)
            lot_basis, proceeds = (
                round_to_cents(covered * trade[column])
                for column in ("purchase_price", "sell_price")
            )
            expected.append(
                (
                    trade["trade_id"],
                    *holding,
                    covered,
                    unmatched,
                    basis,
                    lot_basis,
                    proceeds,
                    proceeds - basis,
                )
            )
    assert_rows(tax.fifo_realized_gains(spark, data_dir), expected)


def test_average_cost_matches_sequential_reference(spark, data_dir):
    expected = []
    for holding, trades in trades_by_holding(data_dir).items():
        shares = cost = sold_cost = proceeds = Decimal(0)
        for trade in trades:
            if not trade["is_sale"]:
                shares = shares + trade["shares"]
                cost = cost + trade["shares"] * trade["purchase_price"]
            elif covered := min(shares, trade["shares"]):
                sale_basis = cost * (covered / shares)
                shares = shares - covered
                cost = cost - sale_basis
                sold_cost = sold_cost + sale_basis
                proceeds += covered * trade["sell_price"]
        avg_cost = float(cost / shares) if shares else None
        expected.append(
            (*holding, shares, float(cost), avg_cost, float(sold_cost), float(proceeds))
        )
    assert_rows(tax.average_cost_basis(spark, data_dir), expected)


FIRST = buy("X", "2021-01-01", 10, 100)
SECOND = buy("X", "2021-03-11", 10, 80)
THIRD = buy("X", "2021-06-10", 4, 90)
LOSS_SALE = sell(FIRST, "2021-03-02", 10, 70)
DEAR = buy("X", "2021-01-04", 10, 100)
CHEAP = buy("X", "2021-01-04", 10, 60)
LATER = buy("X", "2021-03-10", 10, 80)

# Each case is the complete ledger for one account.
WASH_SALE_CASES = {
    "CHAIN": [FIRST, LOSS_SALE, SECOND, sell(SECOND, "2021-05-30", 10, 85), THIRD],
    "EDGES": [
        FIRST,
        LOSS_SALE,
        *[
            buy("X", day, 2, 80)
            for day in ("2021-01-30", "2021-01-31", "2021-04-01", "2021-04-02")
        ],
    ],
    "USED ONCE": [
        FIRST,
        sell(FIRST, "2021-06-01", 5, 70),
        sell(FIRST, "2021-06-02", 5, 10),
        THIRD,
    ],
    "ALREADY SOLD": [
        FIRST,
        SECOND,
        sell(SECOND, "2021-03-12", 10, 81),
        sell(FIRST, "2021-03-15", 10, 70),
    ],
    "SOLD TOGETHER": [
        FIRST,
        SECOND,
        sell(SECOND, "2021-03-15", 10, 70),
        sell(FIRST, "2021-03-15", 10, 70),
    ],
    "OWN LOT": [FIRST, sell(FIRST, "2021-01-05", 5, 70)],
    "PARTLY RELEASED": [FIRST, LOSS_SALE, SECOND, sell(SECOND, "2021-09-01", 4, 200)],
    "BESIDE A GAIN": [
        DEAR,
        CHEAP,
        LATER,
        sell(DEAR, "2021-03-01", 10, 80),
        sell(CHEAP, "2021-03-01", 10, 80),
    ],
    "SAME DAY": [
        DEAR,
        buy("X", "2021-01-04", 10, 99),
        sell(DEAR, "2021-01-14", 10, 70),
    ],
    "LATER GAIN": [
        DEAR,
        CHEAP,
        LATER,
        sell(DEAR, "2021-03-01", 10, 80),
        sell(CHEAP, "2021-09-01", 10, 200),
    ],
    "OVERSOLD": [
        DEAR,
        CHEAP,
        {**LATER, "shares": 20},
        sell(DEAR, "2021-03-01", 20, 80),
    ],
}


@pytest.fixture(scope="module")
def washed(spark, tmp_path_factory):
    ledger = [
        {**row, "account": account}
        for account, rows in WASH_SALE_CASES.items()
        for row in rows
    ]
    lots_df = tax.wash_sale_adjusted_basis(
        spark, write_tables(tmp_path_factory.mktemp("washes"), portfolio=ledger)
    )
    sorted_lots = sorted(lots_df.collect())
    return {
        account: [lot for lot in sorted_lots if lot.account == account]
        for account in WASH_SALE_CASES
    }


def test_carried_loss_turns_gain_into_second_wash_sale(washed):
    first, second, third = washed["CHAIN"]
    assert (first.loss_disallowed, second.loss_carried_in, second.deferred_loss) == (
        300,
        300,
        0,
    )
    assert (second.loss_disallowed, third.deferred_loss, third.adjusted_basis) == (
        100,
        100,
        460,
    )


def test_holding_periods_accumulate_along_wash_sale_chain(washed):
    _, second, third = washed["CHAIN"]
    assert (date(2021, 3, 11) - second.holding_since).days == 60
    assert (date(2021, 6, 10) - third.holding_since).days == 60 + 80


@pytest.mark.parametrize(
    ("case", "deferred"),
    [
        ("EDGES", [0, 0, 60, 60, 0]),
        ("USED ONCE", [0, 120]),
        ("PARTLY RELEASED", [0, 180]),
    ],
)
def test_loss_is_deferred_to_replacement_shares(washed, case, deferred):
    assert [lot.deferred_loss for lot in washed[case]] == deferred


@pytest.mark.parametrize("case", ["ALREADY SOLD", "SOLD TOGETHER", "OWN LOT"])
def test_loss_is_allowed_when_no_replacement_shares_remain(washed, case):
    assert not any(lot.loss_disallowed for lot in washed[case])


@pytest.mark.parametrize(
    ("case", "disallowed_and_basis"),
    [
        ("BESIDE A GAIN", [(0, 0), (200, 0), (0, 1000)]),
        ("SAME DAY", [(0, 1290), (300, 0)]),
        ("LATER GAIN", [(0, 0), (200, 0), (0, 1000)]),
        ("OVERSOLD", [(0, 600), (200, 0), (0, 1800)]),
    ],
)
def test_same_day_lots_are_tracked_separately(washed, case, disallowed_and_basis):
    assert [
        (lot.loss_disallowed, lot.adjusted_basis) for lot in washed[case]
    ] == disallowed_and_basis


def test_assign_chains_excludes_unaffected_lots_and_separates_unconnected_lots():
    sale_days = {0: [100], 110: [300], 320: [], 500: [510], 700: [900], 905: []}
    chains = assign_chains(
        sale_days, dict.fromkeys(sale_days, []) | {0: [100], 700: [900]}
    )
    assert (
        chains[0] == chains[110] == chains[320] != chains[700] == chains[905]
        and 500 not in chains
    )


def reference_wash_sales(trades: list[dict]) -> dict[tuple, Counter]:
    lots = defaultdict(Counter)
    lot_key = itemgetter("purchase_date", "purchase_price")
    for trade in sorted(
        (trade for trade in trades if not trade["is_sale"]), key=lot_key
    ):
        lots[lot_key(trade)].update(
            held=int(trade["shares"] * 10_000), spare=int(trade["shares"] * 10_000)
        )
    sales = [
        row
        for row in trades
        if row["is_sale"]
        and lot_key(row) in lots
        and row["sell_date"] >= lot_key(row)[0]
    ]
    sales.sort(key=lambda sale: (sale["sell_date"], lot_key(sale), sale["trade_id"]))
    for sell_date, same_day_sales in groupby(sales, itemgetter("sell_date")):
        losses = []
        for sale in same_day_sales:
            lot = lots[lot_key(sale)]
            if sold := min(int(sale["shares"] * 10_000), lot["held"]):
                released_loss = Decimal(lot["deferred"]) * sold / lot["held"]
                lot.subtract(
                    deferred=released_loss,
                    spare=lot["spare"] * sold // lot["held"],
                    held=sold,
                )
                losses.append(
                    (
                        sale,
                        sold,
                        released_loss
                        + sold * (sale["purchase_price"] - sale["sell_price"]) / 10_000,
                    )
                )
        for sale, sold, loss in losses:
            sold_lot = lots[lot_key(sale)]
            unmatched = sold if round(loss, 8) > 0 else 0
            days_held = (sell_date - sale["purchase_date"]).days + sold_lot["days"]
            for (buy_date, _), lot in lots.items():
                if (
                    lot is not sold_lot
                    and abs((buy_date - sell_date).days) <= 30
                    and (matched := min(unmatched, lot["spare"]))
                ):
                    disallowed = loss * matched / sold
                    unmatched = unmatched - matched
                    lot.update(
                        spare=-matched,
                        carried=disallowed,
                        deferred=disallowed,
                        days=days_held * matched / lot["held"],
                    )
                    sold_lot.update(disallowed=disallowed)
    return lots


def test_adjusted_basis_matches_sequential_reference(spark, data_dir):
    expected = {
        holding: reference_wash_sales(trades)
        for holding, trades in trades_by_holding(data_dir).items()
    }
    for lot in tax.wash_sale_adjusted_basis(spark, data_dir).collect():
        ref_lot = expected[lot[:2]][lot[2:4]]
        amounts = {
            "disallowed": lot.loss_disallowed,
            "carried": lot.loss_carried_in,
            "deferred": lot.deferred_loss,
        }
        assert all(
            abs(amount - ref_lot[name]) <= Decimal("0.00501")
            for name, amount in amounts.items()
        ), (lot, ref_lot)
        assert (
            abs((lot.purchase_date - lot.holding_since).days - ref_lot["days"]) <= 0.501
        )


def test_adjusted_basis_includes_every_lot_and_conserves_losses(spark, data_dir):
    lots = tax.wash_sale_adjusted_basis(spark, data_dir).collect()
    purchases = [
        trade
        for trade in run_reference_query(data_dir, "complete_trades")
        if not trade["is_sale"]
    ]
    lot_keys = {
        (row["account"], row["symbol"], row["purchase_date"], row["purchase_price"])
        for row in purchases
    }
    assert_rows([lot[:4] for lot in lots], lot_keys)

    imbalance = Counter()
    lot_counts = Counter(lot[:2] for lot in lots)
    for lot in lots:
        imbalance[lot[:2]] += lot.loss_disallowed - lot.loss_carried_in
        assert (
            lot.adjusted_basis == lot.cost_basis + lot.deferred_loss >= lot.cost_basis
        )
        assert lot.holding_since <= lot.purchase_date
        assert lot.current_shares > 0 or lot.deferred_loss == 0
    assert any(lot.deferred_loss for lot in lots)
    assert all(
        abs(imbalance[holding]) <= Decimal("0.01") * lot_counts[holding]
        for holding in lot_counts
    )
