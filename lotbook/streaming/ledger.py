"""Streaming jobs for the trades tab and ledger edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.cells import TRADE_TAB
from lotbook.operators import cleaning
from lotbook.operators.lots import open_holdings
from lotbook.operators.monitoring import compute_edit_delays, aggregate_hourly_activity
from lotbook.plans.inputs import InputTables
from lotbook.schemas import HOLDING_KEY, TRADE_VALUES
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources.batch_log import BatchLog
from lotbook.sources.edited_ledger import EditedLedger
from lotbook.sources.files import join_path
from lotbook.sources.layers import CLEAN, QUARANTINE
from lotbook.sources.scratch import get_output_folder, persisted
from lotbook.sources.stored import StoredTable, partition_by_period
from lotbook.sources.tables import stream_table
from lotbook.streaming.runner import for_each_batch, run_stream


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the trades tab's files as they arrive, and return every row with an ``accepted`` flag.

    Valid rows are appended to the clean table. Invalid rows go to the quarantine table with their raw values.
    """
    output_dir = get_output_folder(spark, settings, "ledger_ingest")
    raw = stream_table(spark, data_dir, "raw_portfolio")
    validated = cleaning.validate_tab(raw, TRADE_TAB)
    clean = BatchLog(
        spark,
        join_path(output_dir, CLEAN),
        cleaning.get_accepted_rows(validated).schema,
    )
    quarantine = BatchLog(spark, join_path(output_dir, QUARANTINE), raw.schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            clean.append(cleaning.get_accepted_rows(batch), batch_id)
            quarantine.append(cleaning.get_rejected_rows(batch), batch_id)

    run_stream(validated.writeStream.foreachBatch(append_batch), output_dir, settings)
    accepted = clean.read().select(
        "sheet_row", F.lit(True).alias("accepted"), *TRADE_VALUES
    )
    rejected = quarantine.read().select("sheet_row", F.lit(False).alias("accepted"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def stream_holdings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a table of open holdings, recomputing those affected by each micro-batch of edits."""
    output_dir = get_output_folder(spark, settings, "live_holdings")
    ledger = EditedLedger(spark, output_dir, HOLDING_KEY, settings.buckets)
    ledger.open_if_absent(
        InputTables(spark, data_dir, settings).table("portfolio"), open_holdings
    )
    edits = stream_table(spark, data_dir, "ledger_edits")
    run_stream(
        for_each_batch(edits, lambda batch: ledger.apply(batch, open_holdings)),
        output_dir,
        settings,
    )
    return ledger.derived.read()


def stream_edit_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a table of hourly edit counts and delays for monitoring the incremental load.

    Edits are counted however late they arrive, so none can be evicted. They are stored in a table partitioned
    by edit date, which all duplicates of an edit share. Each micro-batch re-aggregates its affected hours
    from those partitions.
    """
    output_dir = get_output_folder(spark, settings, "edit_activity")
    edits = compute_edit_delays(stream_table(spark, data_dir, "ledger_edits"))
    stored_edits = StoredTable(
        spark,
        join_path(output_dir, "edits"),
        ["edit_id"],
        edits.schema,
        partition_by_period("hour_start", 1),
    )
    hourly_stats = StoredTable(
        spark,
        join_path(output_dir, "hours"),
        ["hour_start", "edit_kind"],
        aggregate_hourly_activity(edits).schema,
    )

    def update_hourly_stats(batch: DataFrame) -> None:
        affected_keys = (
            stored_edits.merge(batch.distinct()).select(*hourly_stats.keys).distinct()
        )
        hourly_stats.merge(
            aggregate_hourly_activity(stored_edits.matching(affected_keys))
        )

    run_stream(for_each_batch(edits, update_hourly_stats), output_dir, settings)
    return hourly_stats.read()
