"""Realized and unrealized profit and loss (P&L), compared with an equal investment in the benchmark."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import round_to_cents
from lotbook.operators import rules
from lotbook.operators.bars import RECENCY_ORDER, get_latest_bars, filter_traded_bars
from lotbook.operators.benchmark import (
    Timeline,
    get_benchmark_series,
    get_final_benchmark_level,
    get_positive_benchmark_series,
    with_benchmark_level_asof,
    with_benchmark_level,
)
from lotbook.operators.keyed import last_per_key, lookup_join, all_not_null
from lotbook.operators.lots import (
    compute_account_lots,
    compute_lot_balances,
    join_lots_by_symbol,
    open_holdings,
)
from lotbook.operators.trades import (
    get_account_movements,
    get_share_movements,
    with_trade_date_and_price,
)
from lotbook.schemas import HOLDING_KEY, LOT_KEY
from lotbook.sources.scratch import materialize

# Benchmark level columns that the rules require for lots and sales, mapped to their lookup date columns.
_LOT_LEVELS = {"benchmark_bought": "purchase_date"}
_SALE_LEVELS = {**_LOT_LEVELS, "benchmark_sold": "sell_date"}


def _select_mark_prices(latest_bars: DataFrame, *scope_cols: str) -> DataFrame:
    """Project the latest bars to the column names that the rules expect."""
    price = F.col("adj_close").alias("recent_price")
    return latest_bars.select(
        *scope_cols, "symbol", price, F.lit(True).alias("has_bars")
    )


def _with_valuation_date(
    df: DataFrame, prices: DataFrame, benchmark: str, as_of: date
) -> DataFrame:
    current_level = (
        get_final_benchmark_level(prices, benchmark).select("benchmark_now").scalar()
    )
    return df.withColumns({"as_of": F.lit(as_of), "benchmark_now": current_level})


def _compute_sale_values(movements: DataFrame, series: DataFrame) -> DataFrame:
    sales = with_benchmark_level(movements.filter("is_sale"), series, **_SALE_LEVELS)
    return sales.select("*", *rules.columns(rules.SALE_VALUES))


def _aggregate_sales(valued_sales: DataFrame, *scope_cols: Column | str) -> DataFrame:
    return valued_sales.groupBy(*scope_cols, "symbol").agg(
        *rules.columns(rules.SALE_SUMS)
    )


def _aggregate_holdings(
    marked_lots: DataFrame, sale_sums: DataFrame, scope_col: str
) -> DataFrame:
    """Aggregate lots and join the sale totals. Both are grouped by holding, so the join adds no shuffle."""
    return (
        marked_lots.select("*", *rules.columns(rules.LOT_VALUES))
        .groupBy(scope_col, "symbol")
        .agg(*rules.columns(rules.HOLDING_SUMS))
        .join(sale_sums, [scope_col, "symbol"], "full")
        .select("*", *rules.columns(rules.HOLDING_TOTALS))
    )


def _filter_reported_holdings(holdings: DataFrame, scope_col: str) -> DataFrame:
    """Keep reported holdings. Materializing them avoids a second ledger scan for shares with a null symbol."""
    materialized = materialize(
        holdings.select(
            scope_col,
            *rules.METRIC_COLUMNS,
            "is_open",
            "is_priced",
            "sales",
            "recent_price",
        )
    )
    null_symbol_shares = materialized.filter("symbol IS NULL AND is_open").select(
        scope_col, F.col("current_shares").alias("unnamed_shares")
    )
    return lookup_join(
        materialized, materialize(null_symbol_shares), [scope_col], "left"
    ).filter(rules.IS_REPORTED)


def get_lots_with_benchmark(
    ledger: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Return each account's lots with ``benchmark_bought``, the benchmark level on the exact purchase date."""
    series = get_benchmark_series(prices, benchmark)
    return with_benchmark_level(compute_account_lots(ledger), series, **_LOT_LEVELS)


def compute_lot_positions(
    ledger: DataFrame, prices: DataFrame, benchmark: str, as_of: date
) -> DataFrame:
    """Compute each lot's remaining shares, cost bases, purchase and current benchmark levels, and years held."""
    lots = _with_valuation_date(
        get_lots_with_benchmark(ledger, prices, benchmark), prices, benchmark, as_of
    )
    return lots.select(
        *HOLDING_KEY,
        "purchase_date",
        F.col("purchase_price").alias("lot_price"),
        round_to_cents(F.col("purchase_price")).alias("purchase_price"),
        "shares_purchased",
        "shares_sold",
        *rules.LOT_BALANCES,
        F.col("benchmark_bought").alias("sp500_cost_basis"),
        F.col("benchmark_now").alias("sp500_price"),
        *rules.columns(rules.LOT_AGE),
    )


def compute_unrealized_lots(
    ledger: DataFrame, prices: DataFrame, benchmark: str, as_of: date
) -> DataFrame:
    """Value all lots of open holdings that have bars at the latest price, including fully sold lots."""
    trades_with_symbol = ledger.filter(all_not_null("symbol"))
    mark_prices = _with_valuation_date(
        _select_mark_prices(get_latest_bars(prices)), prices, benchmark, as_of
    )
    priced_holdings = lookup_join(
        open_holdings(trades_with_symbol).select(*HOLDING_KEY), mark_prices, ["symbol"]
    )
    return lookup_join(
        get_lots_with_benchmark(trades_with_symbol, prices, benchmark),
        priced_holdings,
        HOLDING_KEY,
    ).select(
        *HOLDING_KEY,
        "purchase_date",
        F.col("purchase_price").alias("lot_price"),
        "current_shares",
        "unr_cost_basis",
        *rules.columns(rules.LOT_AGE),
        "recent_price",
        *rules.columns(rules.LOT_PROFIT, rules.LOT_BENCHMARK_PROFIT),
    )


def compute_realized_sales(
    ledger: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Compute each sale's cost basis, proceeds, years held, and benchmark levels on the purchase and sell dates."""
    return _compute_sale_values(
        get_account_movements(ledger), get_benchmark_series(prices, benchmark)
    ).select(
        "trade_id",
        *HOLDING_KEY,
        "shares",
        *rules.SALE_VALUES,
        F.col("benchmark_bought").alias("real_sp_basis"),
        F.col("benchmark_sold").alias("real_sp_return"),
    )


def compute_realized_totals(
    ledger: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Aggregate all sales by account and symbol, including those that match no lot."""
    sales = _compute_sale_values(
        get_account_movements(ledger), get_benchmark_series(prices, benchmark)
    )
    return _aggregate_sales(sales, "account").select(
        *HOLDING_KEY, *rules.columns(rules.REALIZED_TOTALS)
    )


def compute_holding_totals(
    ledger: DataFrame, prices: DataFrame, benchmark: str, as_of: date
) -> DataFrame:
    """Compute totals and metrics per account and traded symbol. Symbols without bars get cost metrics only.

    Null symbols never match in the join, so their lots and their sales produce one row each.
    """
    mark_prices = _with_valuation_date(
        _select_mark_prices(get_latest_bars(prices)), prices, benchmark, as_of
    )
    series = get_benchmark_series(prices, benchmark)
    lots = with_benchmark_level(
        join_lots_by_symbol(ledger, mark_prices), series, **_LOT_LEVELS
    )
    sales = _compute_sale_values(get_account_movements(ledger), series)
    return _aggregate_holdings(lots, _aggregate_sales(sales, "account"), "account")


def get_reported_holdings(
    ledger: DataFrame, prices: DataFrame, benchmark: str, as_of: date
) -> DataFrame:
    """Return metrics, ``is_open`` and ``recent_price`` for the view's holdings (open with bars, or closed)."""
    return _filter_reported_holdings(
        compute_holding_totals(ledger, prices, benchmark, as_of), "account"
    )


def compute_metrics_by_account(
    ledger: DataFrame, prices: DataFrame, benchmark: str, as_of: date
) -> DataFrame:
    """Compute the performance view for each account."""
    return get_reported_holdings(ledger, prices, benchmark, as_of).select(
        "account", *rules.METRIC_COLUMNS
    )


def _period_end(date_col: str, dates: Sequence[date]) -> Column:
    """Return the earliest of ``dates`` on or after ``date_col``, or null if there is none."""
    return F.coalesce(
        *[F.when(F.col(date_col) <= end, end) for end in sorted(dates)]
    ).alias("period")


def _explode_as_of_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode each row into one row per ``as_of`` date on or after the end of its ``period``."""
    as_of = F.explode(F.lit(sorted(set(dates))))
    return df.withColumn("as_of", as_of).filter(F.col("as_of") >= F.col("period"))


def _get_latest_bars_as_of(prices: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the latest bar per symbol and ``as_of`` date. Only the last bar of each period is exploded."""
    bars = prices.select(
        "symbol", *RECENCY_ORDER, "adj_close", _period_end("bar_date", dates)
    )
    period_end_bars = last_per_key(bars, ["symbol", "period"], RECENCY_ORDER)
    return last_per_key(
        _explode_as_of_dates(period_end_bars, dates), ["as_of", "symbol"], RECENCY_ORDER
    )


def _aggregate_sales_as_of(
    movements: DataFrame, series: DataFrame, dates: Sequence[date]
) -> DataFrame:
    purchase_period = _period_end("purchase_date", dates).alias("bought_in")
    sale_sums = _explode_as_of_dates(
        _aggregate_sales(
            _compute_sale_values(movements, series), "period", purchase_period
        ),
        dates,
    )
    # Avoid look-ahead: a sale's purchase date may be after ``as_of``, so its benchmark level was not yet known.
    known_gain = F.when(
        F.col("bought_in") <= F.col("as_of"), F.col("sale_benchmark_gain")
    )
    by_holding = sale_sums.withColumn("sale_benchmark_gain", known_gain).groupBy(
        "as_of", "symbol"
    )
    return by_holding.agg(*[F.sum(name).alias(name) for name in rules.SALE_SUMS])


def compute_totals_as_of(
    ledger: DataFrame, prices: DataFrame, benchmark: str, dates: Sequence[date]
) -> DataFrame:
    """Compute point-in-time holding totals for each ``as_of`` date, treating the ledger as one portfolio.

    Trades and bars are pre-aggregated per period between consecutive dates; only the aggregates are carried forward.
    """
    prices = prices.filter(F.col("bar_date") <= max(dates))
    series = get_benchmark_series(prices, benchmark)
    latest_bars = _get_latest_bars_as_of(
        filter_traded_bars(prices, ledger, benchmark), dates
    )
    period_ends = prices.groupBy(_period_end("bar_date", dates)).agg(
        F.max("bar_date").alias("last_day")
    )
    last_bar_dates = (
        _explode_as_of_dates(period_ends, dates)
        .groupBy("as_of")
        .agg(F.max("last_day").alias("last_day"))
    )
    benchmark_levels = with_benchmark_level(
        last_bar_dates, series, benchmark_now="last_day"
    )

    movements = with_trade_date_and_price(get_share_movements(ledger)).withColumn(
        "period", _period_end("trade_date", dates)
    )
    period_shares = movements.groupBy(*LOT_KEY, "is_sale", "period").agg(
        F.sum("shares").alias("shares")
    )
    lots = with_benchmark_level(
        compute_lot_balances(_explode_as_of_dates(period_shares, dates), "as_of"),
        series,
        **_LOT_LEVELS,
    )
    lots = lookup_join(
        lots, _select_mark_prices(latest_bars, "as_of"), ["as_of", "symbol"], "left"
    )
    lots = lots.join(F.broadcast(benchmark_levels), "as_of", "left")
    return _aggregate_holdings(
        lots, _aggregate_sales_as_of(movements, series, dates), "as_of"
    )


def compute_metrics_as_of(
    ledger: DataFrame, prices: DataFrame, benchmark: str, dates: Sequence[date]
) -> DataFrame:
    """Compute the performance view as of each of ``dates``, treating the ledger as one portfolio."""
    totals = compute_totals_as_of(ledger, prices, benchmark, dates)
    return _filter_reported_holdings(totals, "as_of").select(
        "as_of", *rules.METRIC_COLUMNS
    )


def benchmark_gain_nearest_day(
    ledger: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Compute each holding's benchmark P&L, forward-filling missing benchmark levels."""
    series = Timeline.of(get_positive_benchmark_series(prices, benchmark))
    lots = (
        with_benchmark_level_asof(compute_account_lots(ledger), series, **_LOT_LEVELS)
        .withColumn("benchmark_now", series.level(series.length - 1))
        .select(*HOLDING_KEY, *rules.columns(rules.LOT_BENCHMARK_PROFIT))
    )
    sales = with_benchmark_level_asof(
        get_account_movements(ledger).filter("is_sale"), series, **_SALE_LEVELS
    )
    return (
        sales.select(*HOLDING_KEY, *_SALE_LEVELS, *rules.columns(rules.SALE_VALUES))
        .unionByName(lots, allowMissingColumns=True)
        .groupBy(*HOLDING_KEY)
        .agg(
            round_to_cents(F.sum("unr_sp500_pl")).alias("tot_unr_sp_pl"),
            round_to_cents(F.expr(rules.SALE_SUMS["sale_benchmark_gain"])).alias(
                "tot_real_sp_pl"
            ),
        )
    )
