"""Apply edits to the ledger idempotently, regardless of arrival order.

A *version* is a snapshot of a trade's eight values: either its row in the initial ledger, which has
no ``edited_at`` and therefore sorts first, or the result of one edit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import coalesce_zero
from lotbook.functions.text import canonicalize
from lotbook.operators.keyed import last_per_key, lookup_join
from lotbook.operators.running import (
    after,
    before,
    running_min,
    apply_running_windows,
    total,
)
from lotbook.schemas import TRADE_VALUES
from lotbook.sources.scratch import materialize

INSERT, DELETE = "insert", "delete"

# A trade's current version is the last one in this sort order.
VERSION_ORDER = ["edited_at", "edit_id"]


def normalize_edits(edits: DataFrame) -> DataFrame:
    """Trim and lowercase ``edit_kind``, leaving the trade values unchanged."""
    return edits.withColumn("edit_kind", F.lower(F.trim("edit_kind")))


def get_initial_versions(ledger: DataFrame) -> DataFrame:
    """Convert ledger rows to initial versions."""
    return ledger.select(
        "trade_id",
        F.lit(None).cast("long").alias("edit_id"),
        F.lit(None).cast("timestamp_ntz").alias("edited_at"),
        F.lit(False).alias("deleted"),
        *TRADE_VALUES,
    )


def edits_to_versions(edits: DataFrame) -> DataFrame:
    """Convert edits to versions. A delete becomes a tombstone with null values that supersedes older edits."""
    is_delete = F.col("edit_kind") == DELETE
    values = [F.when(~is_delete, F.col(name)).alias(name) for name in TRADE_VALUES]
    return normalize_edits(edits).select(
        "trade_id", "edit_id", "edited_at", is_delete.alias("deleted"), *values
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each trade."""
    return last_per_key(versions, ["trade_id"], VERSION_ORDER)


def get_active_trades(latest_versions: DataFrame) -> DataFrame:
    """Build the current ledger from the latest versions, excluding deleted trades."""
    return latest_versions.filter(~F.col("deleted")).select("trade_id", *TRADE_VALUES)


def filter_edited_trades(df: DataFrame, edits: DataFrame) -> DataFrame:
    """Keep the rows whose ``trade_id`` appears in ``edits``."""
    return lookup_join(
        df, edits.select("trade_id").distinct(), ["trade_id"], "left_semi"
    )


def diff_ledgers(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Return each distinct trade whose row count differs between the ledgers, labeled ``added`` or ``removed``.

    Trades are compared on their eight values after canonicalizing text; rows with all values null are ignored.
    Counting both sides in one aggregation avoids a join and combines duplicates before the shuffle.
    """
    combined = stored.withColumn("is_new", F.lit(False)).unionByName(
        exported.withColumn("is_new", F.lit(True))
    )
    combined = combined.withColumns(
        {name: canonicalize(name) for name in ("transaction_type", "account", "symbol")}
    )
    grouped_trades = combined.dropna(how="all", subset=TRADE_VALUES).groupBy(
        *TRADE_VALUES
    )
    counts = F.count_if(~F.col("is_new")).alias("stored_copies"), F.count_if(
        "is_new"
    ).alias("export_copies")
    count_diff = F.col("export_copies") - F.col("stored_copies")
    change_kind = F.when(count_diff > 0, "added").otherwise("removed")
    return (
        grouped_trades.agg(*counts)
        .filter(count_diff != 0)
        .withColumn("change_kind", change_kind)
    )


def _to_history_rows(
    versions: DataFrame, version_number: Column, valid_to: Column
) -> DataFrame:
    return versions.select(
        "trade_id",
        version_number.cast("int").alias("version"),
        "edit_id",
        F.col("edited_at").alias("valid_from"),
        valid_to.cast("timestamp_ntz").alias("valid_to"),
        "deleted",
        *TRADE_VALUES,
    )


def build_initial_history(ledger: DataFrame) -> DataFrame:
    """Build the history of an unedited ledger: each row is version 0 with an unbounded validity interval."""
    return _to_history_rows(get_initial_versions(ledger), F.lit(0), F.lit(None))


def rebuild_history(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Rebuild each edited trade's full history by merging the edits with its stored versions and renumbering."""
    incoming = edits_to_versions(edits)
    stored = filter_edited_trades(history, edits).withColumnRenamed(
        "valid_from", "edited_at"
    )
    versions = materialize(
        stored.select(*incoming.columns).unionByName(incoming).distinct()
    )

    is_edit = F.col("edit_id").isNotNull().cast("int")
    windowed = apply_running_windows(
        versions,
        ["trade_id"],
        before(VERSION_ORDER, earlier_edits=total(is_edit)),
        after(VERSION_ORDER, next_edit=running_min("edited_at")),
    )
    return _to_history_rows(
        windowed, coalesce_zero("earlier_edits") + is_edit, F.col("next_edit")
    )
