"""Tests that incremental batch runs match a full recompute and are published atomically."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotbook.plans.releases import IncrementalBatch, incremental_batch
from lotbook.schemas import SCHEMAS
from tests.compare import assert_rows, run_reference_query
from tests.rows import bar, buy, edit, write_tables

ARRIVAL_TIME_COLUMNS = {
    "ledger_edits": "received_at",
    "price_feed": "fetched_at",
    "index_feed": "fetched_at",
}
MERGE_JOBS = {
    "portfolio": "merge_ledger_edits",
    "prices": "upsert_prices",
    "cash": "upsert_cash",
}


def summaries_after_merging(data_dir: str, output_dir: Path) -> list[tuple]:
    merged_dir = write_tables(
        output_dir,
        **{
            table: run_reference_query(data_dir, query)
            for table, query in MERGE_JOBS.items()
        },
    )
    return [
        tuple(row.values())
        for row in run_reference_query(merged_dir, "account_summary")
    ]


def test_each_run_includes_all_records_received_before_cutoff(
    spark, awkward_dir, tmp_path
):
    cutoff = datetime(2022, 1, 3, 1, 15)
    tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    before_cutoff = {
        name: [row for row in tables[name] if row[column] < cutoff]
        for name, column in ARRIVAL_TIME_COLUMNS.items()
    }
    input_dirs = {
        1: write_tables(
            tmp_path / "early", **tables | before_cutoff | {"raw_cash": []}
        ),
        2: awkward_dir,
    }
    expected = [
        (run, *row)
        for run, path in input_dirs.items()
        for row in summaries_after_merging(path, tmp_path / str(run))
    ]
    assert_rows(incremental_batch(spark, awkward_dir, cutoffs=[cutoff]), expected)


def test_failed_run_is_not_published_and_retry_is_idempotent(
    spark, tmp_path, kept, monkeypatch
):
    input_dir = write_tables(
        tmp_path / "input",
        portfolio=[buy("X", "2021-01-04", 1, 1)],
        prices=[bar("X", "2021-12-31", 2)],
        ledger_edits=[edit(1, 1, "update", "2022-01-20", buy("X", "2021-01-04", 5, 1))],
        price_feed=[bar("X", "2021-12-31", 3.0, fetched_at="2022-01-20")],
        raw_cash=[
            {"cash_date": "2022-01-20", "account": "Roth IRA", "cash_amount": "7"}
        ],
    )

    def read_published_values() -> list:
        tables = IncrementalBatch(spark, input_dir, kept).released_tables()
        value_columns = {
            "portfolio": "shares",
            "prices": "adj_close",
            "cash": "cash_amount",
        }
        return [
            [row[column] for row in tables[name].collect()]
            for name, column in value_columns.items()
        ]

    IncrementalBatch(spark, input_dir, kept).run(
        1, datetime(2022, 1, 16), with_cash=False
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IncrementalBatch, "_summaries", lambda *_: 1 / 0)
        IncrementalBatch(spark, input_dir, kept).run(2)
    assert read_published_values() == [[1], [2], []]

    for _ in range(2):
        assert_rows(
            IncrementalBatch(spark, input_dir, kept)
            .run(2)
            .select("run_number", "total_value"),
            [(2, 22)],
        )
    assert read_published_values() == [[5], [3], [7]]
