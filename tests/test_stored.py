"""Test StoredTable, the keyed sink for merges and streams, and checkpoint directory handling."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotbook.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    get_checkpoint_root,
    temporary_steps,
)
from lotbook.sources.stored import StoredTable, partition_by_hash
from tests.compare import assert_rows
from tests.rows import buy, create_df

INITIAL_ROWS = [("a", "x", 1), ("a", None, 2), ("b", "x", 3)]


@pytest.fixture
def holdings(spark):
    def create_holdings_df(*rows):
        ledger = [
            buy(symbol, None, shares, None, account) for account, symbol, shares in rows
        ]
        return create_df(spark, "portfolio", ledger).select(
            "account", "symbol", "shares"
        )

    return create_holdings_df


@pytest.fixture
def table(spark, tmp_path, holdings):
    stored_table = StoredTable(
        spark, str(tmp_path), ["account", "symbol"], max_change_sets=3
    )
    stored_table.create_if_absent(holdings(*INITIAL_ROWS))
    return stored_table


def test_merge_upserts_by_key_and_preserves_earlier_snapshots(
    spark, tmp_path, table, holdings
):
    snapshot_df = table.read()
    table.merge(holdings(("a", None, 5), ("c", "x", 6)))
    table.merge(holdings(("c", "x", 7)))
    table.create_if_absent(holdings())

    reopened_table = StoredTable(spark, str(tmp_path), table.keys)
    assert_rows(
        reopened_table.read(),
        [("a", "x", 1), ("a", None, 5), ("b", "x", 3), ("c", "x", 7)],
    )
    assert_rows(snapshot_df, INITIAL_ROWS)


def test_merge_replaces_entire_groups_and_compaction_preserves_result(table, holdings):
    account_a, account_b = (
        holdings((name, None, None)).select("account") for name in "ab"
    )
    table.merge(holdings(("a", "x", 8)), replacing=account_a)
    assert_rows(table.read(), [("a", "x", 8), ("b", "x", 3)])
    table.merge(holdings(), replacing=account_b)
    assert_rows(table.read(), [("a", "x", 8)])
    assert table.superseded_folders() == []

    table.merge(holdings(("b", "x", 9)))
    assert_rows(table.read(), [("a", "x", 8), ("b", "x", 9)])
    assert [Path(folder).exists() for folder in table.superseded_folders()] == [
        True
    ] * 4


def test_failed_or_partial_merge_is_not_visible(tmp_path, table, holdings):
    with pytest.raises(Exception, match="lost executor"):
        table.merge(
            table.read().withColumn(
                "shares", F.raise_error("lost executor").cast("decimal(12,4)")
            )
        )
    uncommitted_dir = tmp_path / "0000000001-stopped-changes"
    uncommitted_dir.mkdir()
    # Simulate a truncated Parquet file left by an interrupted writer.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert_rows(table.read(), INITIAL_ROWS)

    table.merge(holdings(("c", "x", 4)))
    assert_rows(table.read(), [*INITIAL_ROWS, ("c", "x", 4)])


def test_small_change_sets_are_compacted_without_rewriting_partitioned_table(
    spark, tmp_path, holdings
):
    def open_table(num_buckets: int) -> StoredTable:
        return StoredTable(
            spark,
            str(tmp_path),
            ["account"],
            None,
            partition_by_hash(["account"], num_buckets),
            max_change_sets=2,
        )

    rows = [(f"a{account_id}", "x", 0) for account_id in range(40)]
    table = open_table(4)
    table.create_if_absent(holdings(*rows))
    initial_version = table.version()
    table.merge(holdings(), replacing=holdings(rows[0]).select("account"))
    table.merge(holdings(("a1", "x", 1)))
    assert [
        Path(folder).name.rpartition("-")[2] for folder in table.superseded_folders()
    ] == ["changes"] * 2
    assert_rows(open_table(4).read(), [("a1", "x", 1), *rows[2:]])
    assert_rows(table.read(initial_version), rows)
    with pytest.raises(ValueError, match="bucket_of_8"):
        open_table(8).read()


def test_only_temporary_steps_are_removed(spark):
    retained_df = materialize(spark.range(3))
    with temporary_steps(spark):
        temp_files = materialize(spark.range(3)).inputFiles()
    assert retained_df.count() == 3 and not any(
        Path(file.removeprefix("file://")).exists() for file in temp_files
    )


def test_missing_table_reads_as_empty_only_if_schema_is_declared(
    spark, tmp_path, holdings
):
    assert (
        StoredTable(spark, str(tmp_path), ["account"], holdings().schema).read().count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path), ["account"]).read()


def test_materialize_writes_under_checkpoint_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_root(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_root(
            SimpleNamespace(conf={CHECKPOINT_DIR: "hdfs:///work"}, sparkContext=context)
        )
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
