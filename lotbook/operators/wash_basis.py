"""Carry disallowed wash sale losses and holding periods over to replacement lots.

Whether a sale is a loss depends on the losses carried into its lot, so dependent sales must be processed
in order. Each holding's purchase dates are first partitioned into *chains*: connected components with no
loss carryover between them. This step uses only dates, so its size is bounded by the date range. Each chain's
lots and sales are then processed independently; those that no loss can affect belong to no chain.
"""

from bisect import bisect, bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import (
    TICKS_PER_UNIT,
    round_to_cents,
    coalesce_zero,
    cast_shares,
    to_ticks,
)
from lotbook.operators.keyed import lookup_join, spread
from lotbook.operators.lots import compute_lot_balances
from lotbook.operators.trades import when_sale
from lotbook.operators.wash_sales import WASH_WINDOW_DAYS
from lotbook.schemas import ACCOUNT_LOT_KEY, HOLDING_KEY
from lotbook.session import pickle_by_value
from lotbook.sources.scratch import materialize

# Dates are days since the Unix epoch; shares and prices are integer ticks (ten-thousandths).
_DAY_KEY = [*HOLDING_KEY, "bought_on"]
_LOT_KEY = [*_DAY_KEY, "paid"]
_AMOUNTS = ["loss_disallowed", "loss_carried_in", "deferred_loss", "carried_days"]
_DAY_FIELDS = "account string, symbol string, bought_on long"
_BATCH_ROWS = 10_000


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _to_record_batches(
    rows: Iterator[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), names=names)


def _wash_window_slice(days: Sequence[int], sold_on: int) -> slice:
    return slice(
        bisect_left(days, sold_on - WASH_WINDOW_DAYS),
        bisect(days, sold_on + WASH_WINDOW_DAYS),
    )


def assign_chains(
    sale_days: Mapping[int, Sequence[int]], loss_days: Mapping[int, Sequence[int]]
) -> dict[int, int]:
    """Map each purchase day that can transfer or receive a loss to its chain ID (its union-find root).

    ``sale_days`` maps each purchase day to the days its lots were sold; ``loss_days`` includes only sales
    below the purchase price. Once a purchase day can receive a loss, any of its sales may become a loss.
    """
    days = sorted(sale_days)
    parents = {}
    visited = set()
    window_representatives = {}

    def find_root(day: int) -> int:
        while parents.setdefault(day, day) != day:
            parents[day] = day = parents[parents[day]]
        return day

    pending = [(day, sold_on) for day in days for sold_on in loss_days[day]]
    while pending:
        day, sold_on = pending.pop()
        # Sales on the same day share a window, so after the first, a union with one representative is enough.
        neighbors = (
            window_representatives[sold_on]
            if sold_on in window_representatives
            else days[_wash_window_slice(days, sold_on)]
        )
        window_representatives[sold_on] = neighbors[:1]
        for neighbor in neighbors:
            parents[find_root(neighbor)] = find_root(day)
            if neighbor not in visited:
                visited.add(neighbor)
                pending += [(neighbor, sale_day) for sale_day in sale_days[neighbor]]
    return {day: find_root(day) for day in parents}


def _assign_chains_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def assign_holding_chains(
        days: list[int],
        buy_dates: list[int],
        sell_dates: list[int],
        loss_flags: list[bool],
    ) -> dict[int, int]:
        sale_days = {day: [] for day in days}
        loss_days = {day: [] for day in days}
        for bought_on, sold_on, is_loss in zip(
            buy_dates, sell_dates, loss_flags, strict=True
        ):
            if bought_on in sale_days:
                sale_days[bought_on].append(sold_on)
                if is_loss:
                    loss_days[bought_on].append(sold_on)
        return assign_chains(sale_days, loss_days)

    chain_rows = (
        (*row[:2], *assignment)
        for row in _rows(batches)
        for assignment in assign_holding_chains(*row[2:]).items()
    )
    return _to_record_batches(chain_rows, [*_DAY_KEY, "chain"])


class _LotEvent(NamedTuple):
    """A sale from a lot, or the lot's purchase when ``sold_on`` and ``received`` are None."""

    account: str
    symbol: str
    chain: int
    sold_on: int | None
    bought_on: int
    paid: int
    trade_id: int | None
    shares: int
    received: int | None


@dataclass(slots=True)
class _Lot:
    """Lot state during chain processing. ``spare`` counts held shares not yet used as replacements."""

    held: int
    spare: int
    loss_disallowed: float = 0.0
    loss_carried_in: float = 0.0
    deferred_loss: float = 0.0
    carried_days: float = 0.0

    def sell(self, shares: int) -> float:
        """Remove shares from the lot and return their pro rata portion of the deferred loss."""
        released_loss = self.deferred_loss * (shares / self.held)
        self.deferred_loss -= released_loss
        self.spare -= self.spare * shares // self.held
        self.held -= shares
        return released_loss

    def replace(self, shares: int, loss: float, days_held: float) -> None:
        """Use spare shares as replacements, carrying over the sold shares' loss and holding period."""
        self.spare -= shares
        self.loss_carried_in += loss
        self.deferred_loss += loss
        self.carried_days += days_held * shares / self.held


class _Chain:
    """Tracks one chain's lots, keyed by purchase day and price, and applies sales to them."""

    def __init__(self, purchases: Iterable[_LotEvent]):
        self.lots = {
            (event.bought_on, event.paid): _Lot(event.shares, event.shares)
            for event in purchases
        }
        self._in_order = list(self.lots.values())
        self._days = [day for day, _ in self.lots]
        # Skip pointers past lots with no spare shares. Lots never regain any, so path compression is safe.
        self._onward = list(range(1, len(self.lots) + 1))

    def _with_spare_shares(self, window: slice) -> Iterator[_Lot]:
        index, skipped_indices = window.start, []
        while True:
            while index < len(self._in_order) and not self._in_order[index].spare:
                skipped_indices.append(index)
                index = self._onward[index]
            while skipped_indices:
                self._onward[skipped_indices.pop()] = index
            if index >= window.stop:
                return
            yield self._in_order[index]
            index += 1

    def _wash(self, sale: _LotEvent, shares: int, loss: float) -> None:
        source_lot = self.lots[sale.bought_on, sale.paid]
        unmatched_shares = shares
        days_held = sale.sold_on - sale.bought_on + source_lot.carried_days
        for lot in self._with_spare_shares(
            _wash_window_slice(self._days, sale.sold_on)
        ):
            if lot is not source_lot:
                matched_shares = min(unmatched_shares, lot.spare)
                disallowed_loss = loss * (matched_shares / shares)
                lot.replace(matched_shares, disallowed_loss, days_held)
                source_lot.loss_disallowed += disallowed_loss
                unmatched_shares -= matched_shares
            if not unmatched_shares:
                return

    def sell_together(self, sales: Iterable[_LotEvent]) -> None:
        """Apply one day's sales. Remove all sold shares first so they cannot replace each other."""
        losses = []
        for sale in sales:
            source_lot = self.lots.get((sale.bought_on, sale.paid))
            if source_lot and (shares_sold := min(sale.shares, source_lot.held)):
                gain = shares_sold * (sale.received - sale.paid) / TICKS_PER_UNIT**2
                if (loss := round(source_lot.sell(shares_sold) - gain, 8)) > 0:
                    losses.append((sale, shares_sold, loss))
        for loss in losses:
            self._wash(*loss)


def _adjust_lots_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def process_chain(events: Iterable[_LotEvent]) -> Iterator[tuple]:
        events_by_sale_day = groupby(events, key=attrgetter("sold_on"))
        chain = _Chain(next(events_by_sale_day)[1])
        for _, sales in events_by_sale_day:
            chain.sell_together(sales)
        get_amounts = attrgetter(*_AMOUNTS)
        return (
            (*key, *get_amounts(lot))
            for key, lot in chain.lots.items()
            if any(get_amounts(lot))
        )

    chains = groupby(
        map(_LotEvent._make, _rows(batches)), key=attrgetter(*HOLDING_KEY, "chain")
    )
    return _to_record_batches(
        ((*key[:2], *lot) for key, events in chains for lot in process_chain(events)),
        [*_LOT_KEY, *_AMOUNTS],
    )


def _with_lot_key(df: DataFrame) -> DataFrame:
    purchase_day = F.unix_date("purchase_date").cast("long")
    return df.withColumns(
        {"bought_on": purchase_day, "paid": to_ticks(F.col("purchase_price"))}
    )


def _is_loss() -> Column:
    return F.col("received") < F.col("paid")


def _chains(events: DataFrame) -> DataFrame:
    """Return the ``chain`` ID for each holding and purchase day, omitting days that belong to no chain."""
    is_sale = F.col("sold_on").isNotNull()
    holdings = events.groupBy(*HOLDING_KEY).agg(
        F.collect_set(F.when(~is_sale, F.col("bought_on"))).alias("days"),
        F.collect_set(
            F.when(is_sale, F.struct("bought_on", "sold_on", _is_loss().alias("lost")))
        ).alias("sales"),
    )
    # Sort so that chain IDs are deterministic across task retries.
    holdings = holdings.withColumn("sales", F.sort_array("sales"))
    holding_dates = holdings.select(
        *HOLDING_KEY, "days", "sales.bought_on", "sales.sold_on", "sales.lost"
    )
    return holding_dates.mapInArrow(
        pickle_by_value(_assign_chains_in_batches), f"{_DAY_FIELDS}, chain long"
    )


def _compute_adjustments(lots: DataFrame, trades: DataFrame) -> DataFrame:
    def shares_to_ticks(shares: str) -> Column:
        return (F.col(shares) * TICKS_PER_UNIT).cast("long").alias("shares")

    trades = _with_lot_key(trades).withColumn(
        "sold_on", when_sale(F.unix_date("sell_date"))
    )
    sell_price_ticks = to_ticks(F.col("sell_price")).alias("received")
    sales = trades.filter("is_sale").select(
        *_LOT_KEY, "sold_on", "trade_id", shares_to_ticks("shares"), sell_price_ticks
    )
    sales = materialize(sales)
    events = sales.unionByName(
        lots.select(*_LOT_KEY, shares_to_ticks("shares_purchased")),
        allowMissingColumns=True,
    )
    # Holdings with no sale below the purchase price have no chain, so filter them out early.
    holdings_with_losses = sales.filter(_is_loss()).select(*HOLDING_KEY).distinct()
    events = materialize(
        lookup_join(events, holdings_with_losses.hint("shuffle_hash"), HOLDING_KEY)
    )
    chain_events = lookup_join(
        events, _chains(events).hint("shuffle_hash"), _DAY_KEY
    ).select(*_LotEvent._fields)
    sorted_events = spread(chain_events, [*HOLDING_KEY, "chain"]).sortWithinPartitions(
        *_LotEvent._fields
    )
    output_schema = ", ".join(
        [_DAY_FIELDS, "paid long", *(f"{name} double" for name in _AMOUNTS)]
    )
    return sorted_events.mapInArrow(
        pickle_by_value(_adjust_lots_in_batches), output_schema
    )


def adjusted_basis(trades: DataFrame) -> DataFrame:
    """Compute each lot's cost basis and holding period start date after all wash sale adjustments.

    A loss is allocated to shares of other lots bought within the window that are still held and not already
    replacements, earliest first and then cheapest. It increases their basis until they are sold, when it may
    be disallowed again. Same-day sales are processed in the same lot order, then in entry order. Sales that
    match no lot or predate their lot are ignored, as are shares sold in excess of the lot's balance.

    Within a holding, ``loss_disallowed`` (on a lot's own sales) and ``loss_carried_in`` have the same total,
    apart from rounding. ``deferred_loss`` is the carried-in loss attributable to the remaining shares.
    """
    valid_trades = trades.filter(F.col("trade_date") >= F.col("purchase_date"))
    remaining_shares = cast_shares(F.greatest("current_shares", F.lit(0))).alias(
        "current_shares"
    )
    lots = _with_lot_key(
        materialize(
            compute_lot_balances(valid_trades).select(
                *ACCOUNT_LOT_KEY, "shares_purchased", remaining_shares
            )
        )
    )
    cost_basis = round_to_cents(F.col("current_shares") * F.col("purchase_price"))
    return lookup_join(
        lots,
        _compute_adjustments(lots, valid_trades).hint("shuffle_hash"),
        _LOT_KEY,
        "left",
    ).select(
        *ACCOUNT_LOT_KEY,
        "shares_purchased",
        "current_shares",
        cost_basis.alias("cost_basis"),
        *[
            round_to_cents(coalesce_zero(name)).alias(name)
            for name in ("loss_disallowed", "loss_carried_in", "deferred_loss")
        ],
        round_to_cents(
            cost_basis + round_to_cents(coalesce_zero("deferred_loss"))
        ).alias("adjusted_basis"),
        F.date_sub(
            "purchase_date", F.round(coalesce_zero("carried_days")).cast("int")
        ).alias("holding_since"),
    )
