"""Incremental loads: merging changes into stored tables instead of reloading them.

Each job initializes its table from the warehouse on the first run. Later runs with the same
``output_dir`` resume from the stored table, and merges are idempotent.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.cells import CASH_TAB
from lotbook.operators import cleaning, edits, price_history, upserts
from lotbook.operators.bars import (
    get_daily_bars,
    filter_traded_bars,
    with_placeholder_bars,
)
from lotbook.operators.cash import daily_balances
from lotbook.operators.performance import compute_metrics_by_account
from lotbook.operators.tidy import normalize_cash
from lotbook.plans.inputs import InputTables
from lotbook.schemas import BALANCE_KEY, BAR_KEY, BAR_VALUES, TRADE_VALUES
from lotbook.session import run_concurrently
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources.edited_ledger import EditedLedger
from lotbook.sources.exports import read_tab
from lotbook.sources.files import join_path, overwrite
from lotbook.sources.layers import LayerStore
from lotbook.sources.scratch import materialize, get_output_folder
from lotbook.sources.stored import StoredTable, partition_by_hash, partition_by_period
from lotbook.sources.tables import table_path

# New bars and balances cover only the last few days, so their tables are partitioned by date.
BARS_BY_QUARTER = partition_by_period("bar_date", 91)
BALANCES_BY_QUARTER = partition_by_period("cash_date", 91)


def merge_ledger_edits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored ledger and return the active trades.

    The table tracks which edit produced each row and keeps tombstones for deleted trades, so a stale
    edit that arrives in a later run has no effect.
    """
    inputs = InputTables(spark, data_dir, settings)
    output_dir = get_output_folder(spark, settings, "merged_ledger")
    ledger = StoredTable(
        spark,
        output_dir,
        ["trade_id"],
        partitioning=partition_by_hash(["trade_id"], settings.buckets),
    )
    ledger.create_if_absent(edits.get_initial_versions(inputs.table("portfolio")))
    incoming_versions = edits.edits_to_versions(inputs.table("ledger_edits"))
    existing_versions = ledger.matching(incoming_versions.select("trade_id").distinct())
    ledger.merge(
        edits.get_latest_versions(existing_versions.unionByName(incoming_versions))
    )
    return edits.get_active_trades(ledger.read())


def ledger_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store every trade version with its validity interval (SCD Type 2), inserting late-arriving edits in order."""
    inputs = InputTables(spark, data_dir, settings)
    output_dir = get_output_folder(spark, settings, "ledger_history")
    history = StoredTable(
        spark,
        output_dir,
        ["trade_id", "version"],
        partitioning=partition_by_hash(["trade_id"], settings.buckets),
    )
    history.create_if_absent(edits.build_initial_history(inputs.table("portfolio")))
    incoming_edits = inputs.table("ledger_edits")
    history.merge(
        edits.rebuild_history(history.read_near(incoming_edits), incoming_edits)
    )
    return history.read()


def refresh_metrics_incrementally(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute the stored metrics only for accounts affected by edits, flagging them as ``touched``.

    An edit affects both the account it specifies and the trade's previous account.
    """
    inputs = InputTables(spark, data_dir, settings)
    output_dir = get_output_folder(spark, settings, "account_metrics")
    ledger = EditedLedger(spark, output_dir, ["account"], settings.buckets)

    def compute_metrics(
        trades: DataFrame, prices: DataFrame, touched: bool
    ) -> DataFrame:
        metrics = compute_metrics_by_account(
            trades, prices, settings.benchmark, settings.valuation_date
        )
        return metrics.withColumn("touched", F.lit(touched))

    def recompute_affected_accounts(trades: DataFrame) -> DataFrame:
        trades = materialize(trades)
        return compute_metrics(
            trades,
            with_placeholder_bars(
                filter_traded_bars(inputs.prices, trades, settings.benchmark),
                inputs.prices,
            ),
            True,
        )

    ledger.open_if_absent(
        inputs.table("portfolio"),
        partial(compute_metrics, prices=inputs.prices, touched=False),
    )
    ledger.apply(inputs.table("ledger_edits"), recompute_affected_accounts)
    return ledger.derived.read()


def detect_ledger_changes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    export: str | None = None,
) -> DataFrame:
    """Diff the ledger against a new full export that has no IDs, and write the trades to add and remove.

    ``export`` is a Parquet path with the eight trade value columns. It defaults to ``ledger_export`` in ``data_dir``.
    """
    stored = (
        InputTables(spark, data_dir, settings).table("portfolio").select(*TRADE_VALUES)
    )
    exported = spark.read.parquet(
        export or table_path(data_dir, "ledger_export")
    ).select(*TRADE_VALUES)
    changes = edits.diff_ledgers(stored, exported.to(stored.schema))
    return overwrite(changes, get_output_folder(spark, settings, "ledger_changes"))


def _upsert(
    table: StoredTable, initial_df: DataFrame, source: Callable[[], DataFrame]
) -> DataFrame:
    initialize_table = partial(
        table.create_if_absent, upserts.mark_unchanged(initial_df)
    )
    _, source_df = run_concurrently(initial_df.sparkSession, [initialize_table, source])
    table.merge(
        upserts.detect_changes(source_df, table.read_near(source_df), table.keys)
    )
    return table.read()


def upsert_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the latest bars from both feeds into the stored prices; ``outcome`` records each bar's last change."""
    inputs = InputTables(spark, data_dir, settings)
    output_dir = get_output_folder(spark, settings, "merged_prices")
    feeds = inputs.table("price_feed"), inputs.table("index_feed")
    validated = cleaning.validate_bars(
        price_history.union_feeds(*feeds, settings.benchmark)
    )
    return _upsert(
        StoredTable(
            spark, join_path(output_dir, "table"), BAR_KEY, partitioning=BARS_BY_QUARTER
        ),
        get_daily_bars(inputs.prices, *BAR_VALUES),
        lambda: LayerStore(spark, output_dir).store_screened(
            "prices", validated, cleaning.latest_deliveries
        ),
    )


def upsert_cash(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the cash tab into the stored balances; ``outcome`` records each balance's last change."""
    inputs = InputTables(spark, data_dir, settings)
    output_dir = get_output_folder(spark, settings, "merged_cash")
    validated = cleaning.validate_tab(
        read_tab(spark, data_dir, "raw_cash", settings), CASH_TAB
    )
    return _upsert(
        StoredTable(
            spark,
            join_path(output_dir, "table"),
            BALANCE_KEY,
            partitioning=BALANCES_BY_QUARTER,
        ),
        daily_balances(inputs.cash),
        lambda: daily_balances(
            normalize_cash(
                LayerStore(spark, output_dir).store_screened("cash", validated)
            ),
            "sheet_row",
        ),
    )


def price_fetch_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date ranges to request from the vendor to complete each traded symbol's price history."""
    inputs = InputTables(spark, data_dir, settings)
    return price_history.build_fetch_plan(
        inputs.ledger,
        inputs.prices,
        settings.benchmark,
        settings.benchmark_start,
        settings.last_closed_day,
    )


def price_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find symbols whose history must be refetched because the vendor restated adjusted closes."""
    inputs = InputTables(spark, data_dir, settings)
    return price_history.detect_restatements(inputs.prices, inputs.table("price_feed"))
