"""Test that incremental and streaming jobs give the same result however their input is batched or replayed."""

from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from lotbook.jobs import JOBS
from lotbook.plans import incremental
from lotbook.sources.layers import CLEAN, QUARANTINE, LayerStore
from lotbook.sources.scratch import get_checkpoint_root
from lotbook.sources.stored import StoredTable
from lotbook.sources.tables import table_path
from lotbook.streaming.market import stream_price_alerts
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import bar, buy, edit, write_tables

# The tables each job ingests incrementally.
INCREMENTAL_INPUTS = {
    "merge_ledger_edits": ["ledger_edits"],
    "ledger_history": ["ledger_edits"],
    "refresh_metrics_incrementally": ["ledger_edits"],
    "stream_ledger_ingest": ["raw_portfolio"],
    "stream_holdings": ["ledger_edits"],
    "stream_edit_activity": ["ledger_edits"],
    "stream_market_value": ["price_feed"],
    "stream_price_alerts": ["price_feed"],
    "stream_trade_price_check": ["ledger_edits", "price_feed"],
}
STREAMING_JOBS = [name for name in INCREMENTAL_INPUTS if name.startswith("stream_")]


def split_input(name: str) -> tuple[dict, list[dict]]:
    """Return the job's static tables and two batches of incremental input. Rows are shuffled, so many arrive late."""
    tables = generate_edge_case_tables()
    incremental_tables = {
        table: tables.pop(table) for table in INCREMENTAL_INPUTS[name]
    }
    return tables, [
        {table: rows[offset::2] for table, rows in incremental_tables.items()}
        for offset in range(2)
    ]


@pytest.mark.parametrize(
    "name", [name for name in INCREMENTAL_INPUTS if name not in STREAMING_JOBS]
)
def test_incremental_loads_with_replay_match_full_load(
    spark, tmp_path, kept, awkward_dir, name
):
    static_tables, (first, second) = split_input(name)
    for run, batch in enumerate([first, second, first]):
        result_df = JOBS[name](
            spark, write_tables(tmp_path / f"run{run}", **static_tables, **batch), kept
        )
    assert_matches_sql(result_df, awkward_dir, name)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_and_replays_batch_idempotently(
    spark, tmp_path, kept, awkward_dir, name
):
    static_tables, batches = split_input(name)
    input_dir = write_tables(tmp_path / "input", **static_tables)
    for batch in batches:
        JOBS[name](spark, write_tables(input_dir, **batch), kept)

    # Without its commit log entry, Spark treats the last micro-batch as incomplete and replays it.
    (commits_dir,) = Path(kept.output_dir).glob("*/checkpoint/commits")
    for commit_file in (commits_dir / "1", commits_dir / ".1.crc"):
        commit_file.unlink()
    assert_matches_sql(JOBS[name](spark, input_dir, kept), awkward_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOBS if name != "stream_ledger_ingest"]
)
def test_stream_recovers_from_failure_between_table_merges(
    spark, awkward_dir, kept, monkeypatch, name
):
    merges = iter([StoredTable.merge])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            StoredTable, "merge", lambda *args, **kwargs: next(merges)(*args, **kwargs)
        )
        JOBS[name](spark, awkward_dir, kept)
    assert_matches_sql(JOBS[name](spark, awkward_dir, kept), awkward_dir, name)


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("stream_holdings", 1),
        ("refresh_metrics_incrementally", 1),
        ("stream_edit_activity", 1),
        ("stream_trade_price_check", 1),
        ("stream_price_alerts", 3),
    ],
)
def test_single_row_update_prunes_partitions_and_cleans_up_checkpoints(
    spark, tmp_path, kept, monkeypatch, name, most
):
    days = [(date(2021, 1, 1) + timedelta(40 * i)).isoformat() for i in range(8)]
    trades = [buy("X", day, 1, 1, account=day) for day in days]

    def ingest_batch(
        input_dir: Path, indices: range, first_id: int, **extra_tables: list
    ) -> None:
        edits = [
            edit(first_id + i, i + 1, "insert", days[i], trades[i]) for i in indices
        ]
        bars = [
            bar("X", days[i], 2.0**i, delivery_id=first_id + i, fetched_at=days[i])
            for i in indices
        ]
        JOBS[name](
            spark,
            write_tables(
                input_dir, ledger_edits=edits, price_feed=bars, **extra_tables
            ),
            kept,
        )

    def list_partitions() -> set[Path]:
        return set(Path(kept.output_dir).glob("*/*/*/*_of_*=*"))

    def list_checkpoints() -> set[Path]:
        return set(
            Path(get_checkpoint_root(spark).removeprefix("file:")).glob("*/step-*")
        )

    ingest_batch(tmp_path / "input", range(8), 0, portfolio=trades)
    old_partitions = list_partitions()
    old_checkpoints = list_checkpoints()
    read_paths = set()
    original_read = DataFrameReader.parquet

    def spy_read(reader: DataFrameReader, *paths: str, **options: object):
        read_paths.update(map(Path, paths))
        return original_read(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read)
    # Stub out the full table scan, which is only used to return the job's result.
    monkeypatch.setattr(StoredTable, "read", lambda _: None)
    ingest_batch(
        tmp_path / ("input" if name in STREAMING_JOBS else "later"), range(4, 5), 100
    )
    touched = defaultdict(set)
    for partition in read_paths & old_partitions | list_partitions() - old_partitions:
        touched[partition.parents[1]].add(partition.name)
    assert (
        max(map(len, touched.values()))
        == most
        < len({partition.name for partition in old_partitions})
    )
    assert list_checkpoints() == old_checkpoints


def test_supports_inputs_partitioned_by_ingestion_day(spark, tmp_path, awkward_dir):
    for table in ("portfolio", "prices", "ledger_edits"):
        df = spark.read.parquet(table_path(awkward_dir, table))
        writer = df.withColumn("day", df[0] % 3).write.partitionBy("day")
        writer.parquet(table_path(str(tmp_path), table))
    for name in ("stream_holdings", "portfolio_metrics"):
        assert_matches_sql(JOBS[name](spark, str(tmp_path)), awkward_dir, name)


@pytest.mark.parametrize("dataset", ["prices", "cash"])
def test_upsert_is_idempotent_and_quarantines_rejected_rows(
    spark, awkward_dir, kept, dataset
):
    name = f"upsert_{dataset}"
    JOBS[name](spark, awkward_dir, kept)
    assert_matches_sql(JOBS[name](spark, awkward_dir, kept), awkward_dir, name)
    layers = LayerStore(spark, f"{kept.output_dir}/merged_{dataset}")
    assert (
        0
        < layers.read(QUARANTINE, dataset).count()
        < layers.read(CLEAN, dataset).count()
    )


def test_late_bar_retracts_alert_on_next_bar(spark, tmp_path, kept):
    def ingest_bars(*bars):
        rows = [
            bar("X", f"2022-01-0{day}", close, delivery_id=day, fetched_at="2022-01-10")
            for day, close in bars
        ]
        return stream_price_alerts(
            spark, write_tables(tmp_path / "input", price_feed=rows), kept
        )

    assert_rows(
        ingest_bars((3, 100.0), (5, 108.0)).select("ratio", "direction"), [(1.08, "up")]
    )
    assert_rows(ingest_bars((4, 104.0)), [])


def test_finds_adjacent_bars_across_empty_and_cleared_partitions(spark, tmp_path, kept):
    def ingest_bars(first_id, *bars):
        rows = [
            bar("X", *quote, delivery_id=i, fetched_at="2022-01-10")
            for i, quote in enumerate(bars, first_id)
        ]
        return stream_price_alerts(
            spark, write_tables(tmp_path / "input", price_feed=rows), kept
        )

    ingest_bars(
        1,
        ("2018-01-01", 1.0),
        ("2019-01-01", 2.0),
        ("2020-01-01", 6.0),
        ("2021-01-01", 24.0),
    )
    assert_rows(ingest_bars(5, ("2020-01-01", None)).select("ratio"), [(2.0,), (12.0,)])


def test_late_arriving_stale_edit_does_not_undo_delete(spark, tmp_path, kept):
    trade = buy("X", "2021-01-04", 1, 1)
    runs = [
        (edit(2, 1, "delete", "2022-01-02"), 0),
        (edit(3, 1, "update", "2022-01-01", trade), 0),
        (edit(1, 1, "update", "2022-01-03", trade), 1),
    ]
    for run, (change, expected_count) in enumerate(runs):
        input_dir = write_tables(
            tmp_path / f"run{run}", portfolio=[trade], ledger_edits=[change]
        )
        assert (
            incremental.merge_ledger_edits(spark, input_dir, kept).count()
            == expected_count
        )
