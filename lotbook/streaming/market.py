"""Streaming jobs for the vendor's price feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators.keyed import semi_join, last_per_key, all_not_null
from lotbook.operators.lots import open_holdings
from lotbook.operators.monitoring import (
    DELIVERY_ORDER,
    QUOTE_ORDER,
    compute_account_values,
    find_affected_bars,
    check_trade_prices,
    get_inserted_trades,
    has_close,
    compute_mid_prices,
    find_adjacent_periods,
    detect_price_alerts,
    get_valid_quotes,
)
from lotbook.operators.tidy import normalize_feed
from lotbook.plans.inputs import InputTables
from lotbook.schemas import BAR_KEY, HOLDING_KEY
from lotbook.session import run_concurrently
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources.files import join_path
from lotbook.sources.scratch import materialize, get_output_folder
from lotbook.sources.stored import StoredTable, partition_by_hash, partition_by_period
from lotbook.sources.tables import stream_table
from lotbook.streaming.runner import for_each_batch, run_stream

# Bars and trades are partitioned into periods of this many days.
PERIOD_DAYS = 32


def _upsert_latest(table: StoredTable, batch: DataFrame, order: list[str]) -> DataFrame:
    """Upsert the batch, keeping the latest row per key, and return the rows now stored for its keys."""
    candidates = table.matching(batch.select(*table.keys).distinct()).unionByName(batch)
    return table.merge(last_per_key(candidates, table.keys, order))


def _period_start() -> Column:
    return F.date_sub("bar_date", F.pmod(F.unix_date("bar_date"), F.lit(PERIOD_DAYS)))


def stream_market_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest price per symbol, and revalue the accounts holding a symbol when a bar arrives for it."""
    inputs = InputTables(spark, data_dir, settings)
    output_dir = get_output_folder(spark, settings, "live_values")
    holdings = StoredTable(spark, join_path(output_dir, "holdings"), HOLDING_KEY)
    quotes = StoredTable(spark, join_path(output_dir, "quotes"), ["symbol"])
    account_values = StoredTable(spark, join_path(output_dir, "values"), ["account"])

    initial_holdings = open_holdings(
        inputs.ledger.filter(all_not_null("symbol"))
    ).filter(F.col("shares") > 0)
    # Stored bars have no fetch timestamp, so a feed bar for the same date takes precedence.
    initial_quotes = last_per_key(
        get_valid_quotes(inputs.prices, F.lit(None), "prices_id"),
        ["symbol"],
        QUOTE_ORDER,
    )
    run_concurrently(
        spark,
        [
            lambda: holdings.create_if_absent(initial_holdings),
            lambda: quotes.create_if_absent(initial_quotes),
        ],
    )
    account_values.create_if_absent(
        compute_account_values(holdings.read(), quotes.read())
    )

    def revalue_accounts(batch: DataFrame) -> None:
        symbols = _upsert_latest(quotes, batch, QUOTE_ORDER).select("symbol").distinct()
        affected_accounts = (
            semi_join(holdings.read(), symbols).select("account").distinct()
        )
        account_values.merge(
            compute_account_values(
                semi_join(holdings.read(), affected_accounts), quotes.read()
            )
        )

    feed = normalize_feed(stream_table(spark, data_dir, "price_feed"))
    run_stream(
        for_each_batch(
            get_valid_quotes(feed, F.col("fetched_at"), "delivery_id"), revalue_accounts
        ),
        output_dir,
        settings,
    )
    return account_values.read()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a table of alerts for price moves over five percent.

    A late or corrected bar can add or remove its own alert and that of the next bar, so only those are
    replaced. Closing prices are partitioned by period. A small index of the periods in which each symbol
    has a close locates the adjacent bars, so a micro-batch skips all other periods.

    Bar keys are far smaller on disk than in memory, so they are never broadcast.
    """
    output_dir = get_output_folder(spark, settings, "price_alerts")
    by_date = partition_by_period("bar_date", PERIOD_DAYS)
    feed = normalize_feed(stream_table(spark, data_dir, "price_feed"))
    bar_stream = feed.select(*BAR_KEY, *DELIVERY_ORDER, "close_price")
    by_symbol = partition_by_hash(["symbol"], settings.buckets)
    closes = StoredTable(
        spark, join_path(output_dir, "closes"), BAR_KEY, bar_stream.schema, by_date
    )
    period_index = StoredTable(
        spark,
        join_path(output_dir, "periods"),
        BAR_KEY,
        bar_stream.select(*BAR_KEY).schema,
        by_symbol,
    )
    alerts = StoredTable(
        spark,
        join_path(output_dir, "alerts"),
        BAR_KEY,
        detect_price_alerts(bar_stream).schema,
        by_date,
    )

    def get_periods(bars: DataFrame) -> DataFrame:
        return bars.select("symbol", _period_start().alias("bar_date")).distinct()

    def read_closes(periods: DataFrame) -> DataFrame:
        stored_closes = closes.read_near(periods).withColumn("start", _period_start())
        return semi_join(stored_closes, periods.toDF("symbol", "start").hint("merge"))

    def update_alerts(batch: DataFrame) -> None:
        changed_bars = _upsert_latest(closes, batch, DELIVERY_ORDER)
        changed_periods = materialize(get_periods(changed_bars))
        period_index.merge(
            get_periods(read_closes(changed_periods).filter(has_close())),
            replacing=changed_periods,
        )
        periods_with_closes = period_index.matching(
            changed_periods.select("symbol").distinct()
        )
        adjacent_closes = read_closes(
            materialize(find_adjacent_periods(changed_periods, periods_with_closes))
        )
        affected_bars = materialize(find_affected_bars(adjacent_closes, changed_bars))
        alerts.merge(
            semi_join(
                detect_price_alerts(adjacent_closes), affected_bars.hint("merge")
            ),
            replacing=affected_bars,
        )

    run_stream(for_each_batch(bar_stream, update_alerts), output_dir, settings)
    return alerts.read()


def stream_trade_price_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join new trades to same-day bars as both arrive, appending each pair to a table exactly once.

    Either side can arrive arbitrarily late, so rows can never be evicted. Both are therefore stored in
    tables rather than in stream-stream join state, which would grow unbounded and cannot split a hot key.
    The tables are partitioned by date, and each micro-batch reads only the periods its rows fall in.
    """
    output_dir = get_output_folder(spark, settings, "trade_price_checks")
    by_date = partition_by_period("bar_date", PERIOD_DAYS)
    trade_stream = get_inserted_trades(stream_table(spark, data_dir, "ledger_edits"))
    bar_stream = compute_mid_prices(stream_table(spark, data_dir, "price_feed"))
    trades = StoredTable(
        spark,
        join_path(output_dir, "trades"),
        ["edit_id"],
        trade_stream.schema,
        by_date,
    )
    bars = StoredTable(
        spark,
        join_path(output_dir, "bars"),
        ["delivery_id"],
        bar_stream.schema,
        by_date,
    )
    pair_schema = check_trade_prices(trade_stream, bar_stream).schema
    checks = StoredTable(
        spark, join_path(output_dir, "checks"), [*trades.keys, *bars.keys], pair_schema
    )

    def get_new_rows(table: StoredTable, df: DataFrame) -> DataFrame:
        incoming = df.filter(all_not_null(*table.keys)).distinct()
        existing = table.matching(incoming.select(*table.keys, "bar_date"))
        return materialize(incoming.join(existing, table.keys, "left_anti"))

    def check_batch(batch: DataFrame) -> None:
        join_sides = [
            (trades, batch.select(*trade_stream.columns)),
            (bars, batch.select(*bar_stream.columns)),
        ]
        new_trades, new_bars = run_concurrently(
            spark, [partial(get_new_rows, *side) for side in join_sides]
        )
        new_trade_checks = check_trade_prices(
            new_trades, bars.read_near(new_trades).unionByName(new_bars)
        )
        # Write the pairs first: until both sides are also stored, a replayed batch still treats its rows as new.
        checks.merge(
            new_trade_checks.unionByName(
                check_trade_prices(trades.read_near(new_bars), new_bars)
            )
        )
        run_concurrently(
            spark, [partial(trades.merge, new_trades), partial(bars.merge, new_bars)]
        )

    combined_stream = trade_stream.unionByName(bar_stream, allowMissingColumns=True)
    run_stream(for_each_batch(combined_stream, check_batch), output_dir, settings)
    return checks.read()
