"""Tests that broadcast size, shuffle volume and per-task data grow no faster than the job's input."""

import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lotbook import Settings
from lotbook.jobs import JOBS
from lotbook.operators import keyed, wash_basis
from lotbook.operators.lots import (
    compute_account_lots,
    join_lots_by_symbol,
    open_holdings,
)
from lotbook.plans.inputs import InputTables
from lotbook.sources import files, scratch, stored
from lotbook.sources.stored import StoredTable, partition_by_hash
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import buy, sell, write_tables
from tests.test_scale import find_input_subplans


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_holding_correlations_uses_no_broadcast(spark, awkward_dir):
    assert not find_input_subplans(
        explain_plan(JOBS["holding_correlations"](spark, awkward_dir)),
        "BroadcastExchange",
    )


def max_shuffle_rows(executed_df: DataFrame) -> float:
    return max(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)",
                explain_plan(executed_df, "formatted"),
            ),
        )
    )


@pytest.fixture
def large_table(spark, tmp_path, set_conf, monkeypatch) -> StoredTable:
    """Create a 5,000-row table with one null key, overriding size thresholds so it is treated as large."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(stored, "SIFT_FROM_BYTES", 0)
    table = StoredTable(
        spark, str(tmp_path), ["key"], partitioning=partition_by_hash(["key"], 2)
    )
    table.create_if_absent(
        spark.range(5000).selectExpr("nullif(id, 0) AS key", "id AS value")
    )
    return table


def test_reading_merged_table_shuffles_only_changed_rows(spark, large_table):
    large_table.merge(
        spark.range(10).selectExpr("nullif(id, 0) AS key", "-1L AS value")
    )
    merged_df = large_table.read()
    assert_rows(
        merged_df, [(key or None, -1 if key < 10 else key) for key in range(5000)]
    )
    assert max_shuffle_rows(merged_df) == 10


def test_saturated_key_prefilter_does_not_drop_or_duplicate_rows(
    spark, large_table, monkeypatch
):
    monkeypatch.setattr(keyed, "SIEVE_WORD_BITS", 1)
    large_table.merge(
        spark.range(50).selectExpr("nullif(id, 0) AS key", "-1L AS value")
    )
    assert_rows(
        large_table.read(),
        [(key or None, -1 if key < 50 else key) for key in range(5000)],
    )


def test_lot_matching_and_price_join_shuffle_ledger_once(spark, awkward_dir, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = InputTables(spark, awkward_dir, Settings())
    counts_df = inputs.prices.groupBy("symbol").agg(F.count("*").alias("bars"))
    lots_df = join_lots_by_symbol(inputs.ledger, counts_df)
    expected_df = compute_account_lots(inputs.ledger).join(counts_df, "symbol", "left")
    assert (
        sum(
            "purchase_price" in subplan
            for subplan in find_input_subplans(explain_plan(lots_df), "Exchange")
        )
        == 1
    )
    assert_rows(lots_df.select(*expected_df.columns), expected_df)


def test_key_lookup_shuffles_only_matching_rows(spark, large_table):
    matched_df = large_table.matching(
        spark.range(10).selectExpr("nullif(id, 0) AS key")
    )
    assert_rows(matched_df, [(key or None, key) for key in range(10)])
    assert max_shuffle_rows(matched_df) == 10


def test_incremental_metrics_match_reference_with_key_prefilter(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(stored, "SIFT_FROM_BYTES", 0)
    job_name = "refresh_metrics_incrementally"
    assert_matches_sql(JOBS[job_name](spark, awkward_dir), awkward_dir, job_name)


def test_rollup_does_not_expand_symbol_level_rows(spark, awkward_dir):
    plan = explain_plan(JOBS["trading_activity_rollup"](spark, awkward_dir))
    assert {"symbol" in line for line in plan.splitlines() if "Expand" in line} == {
        False
    }


@pytest.fixture
def plans_written(spark, awkward_dir, monkeypatch) -> Callable[[str], dict[str, str]]:
    """Return a function that runs a job and maps each new output path to the written DataFrame's plan."""
    dfs_by_path = {}
    original_write_new = files.write_new

    def spy_write(df: DataFrame, folder: str, *partition_by: list[str]) -> DataFrame:
        dfs_by_path[folder] = df
        return original_write_new(df, folder, *partition_by)

    def run_job(job_name: str) -> dict[str, str]:
        JOBS[job_name](spark, awkward_dir)
        return {path: explain_plan(df) for path, df in dfs_by_path.items()}

    for module in (files, scratch):
        monkeypatch.setattr(module, "write_new", spy_write)
    return run_job


def test_initial_ledger_is_written_without_shuffle(plans_written):
    plans = plans_written("stream_holdings")
    snapshot_plans = [
        plan
        for path, plan in plans.items()
        if re.search(r"/(versions|trades)/[^/]*-full$", path)
    ]
    assert ["Exchange" in plan for plan in snapshot_plans] == [False, False]


def write_plan_has_sort(session: SparkSession, path: str) -> bool:
    """Return whether the session's plan for inserting into a partitioned directory includes a sort."""
    table_df = session.read.parquet(path)
    (plan,) = session.sql(
        "EXPLAIN INSERT INTO {table} SELECT * FROM {table}", table=table_df
    ).first()
    assert "WriteFiles" in plan
    return "Sort [" in plan


def test_partitioned_write_skips_sort_and_leaves_session_unchanged(
    spark, tmp_path, monkeypatch
):
    sort_flags = []
    original_parquet = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str, **options: object) -> None:
        original_parquet(writer, path, **options)
        sort_flags.append(
            (write_plan_has_sort(writer._spark, path), write_plan_has_sort(spark, path))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    table = StoredTable(
        spark, str(tmp_path), ["id"], None, partition_by_hash(["id"], 16)
    )
    views_before_df = spark.sql("SHOW VIEWS")
    table.create_if_absent(spark.range(100))
    table.merge(spark.range(90, 110))
    assert sort_flags == [(False, True)] * 2
    assert_rows(spark.sql("SHOW VIEWS"), views_before_df)


@pytest.mark.parametrize("buckets", [16, 40, 80])
def test_writes_rows_to_correct_partitions_for_any_bucket_count(
    spark, tmp_path, buckets
):
    df = spark.range(2000, numPartitions=1)
    table = StoredTable(
        spark, str(tmp_path), ["id"], partitioning=partition_by_hash(["id"], buckets)
    )
    table.create_if_absent(df)
    written_df = spark.read.parquet(str(tmp_path / table.version())).filter(
        "id IS NOT NULL"
    )
    assert_rows(
        written_df,
        df.selectExpr(
            "id", f"CAST(pmod(xxhash64(id), {buckets}) AS int) AS bucket_of_{buckets}"
        ),
    )


def test_lots_are_aggregated_after_shuffle_and_not_reshuffled(spark, tmp_path):
    lots = [
        buy("X", f"{year}-01-04", 2, price)
        for year in (2020, 2021)
        for price in range(100)
    ]
    sales = [sell(lots[0], "2022-01-03", 2, 1), sell(lots[1], "2022-01-03", 1, 1)]
    input_dir = write_tables(tmp_path, portfolio=[*lots, *sales, buy("X", None, 5, 1)])
    holdings_df = open_holdings(InputTables(spark, input_dir, Settings()).ledger)
    assert sorted(
        "Aggregate" in subplan
        for subplan in find_input_subplans(explain_plan(holdings_df), "Exchange")
    ) == [False, True]
    assert_rows(holdings_df, [("ROTH IRA", "X", 402, 200)])
    assert re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", explain_plan(holdings_df, "formatted")
    ) == ["3", "203"]


def test_anomaly_job_joins_prices_and_scores_entries_once(plans_written):
    entries_plan, *_, ranking_plan = plans_written("trade_anomaly_scores").values()
    assert entries_plan.count("LeftOuter") == 1
    assert "rangepartitioning" in ranking_plan and "Join" not in ranking_plan


def test_price_alerts_do_not_broadcast_bar_keys(plans_written):
    assert {
        "BroadcastExchange" in plan
        for plan in plans_written("stream_price_alerts").values()
    } == {False}


def test_wash_sale_chain_search_is_limited_to_holdings_with_losses(
    spark, tmp_path, monkeypatch
):
    gain_lot = buy("UP", "2021-01-04", 1, 10)
    loss_lot = buy("DOWN", "2021-01-04", 1, 10)
    sales = [sell(gain_lot, "2021-02-01", 1, 12), sell(loss_lot, "2021-02-01", 1, 8)]
    input_dir = write_tables(
        tmp_path,
        portfolio=[gain_lot, loss_lot, *sales, buy("DOWN", "2021-02-02", 1, 8)],
    )
    captured_dfs = []
    original_chains = wash_basis._chains
    monkeypatch.setattr(
        wash_basis, "_chains", lambda df: captured_dfs.append(df) or original_chains(df)
    )
    lots_df = JOBS["wash_sale_adjusted_basis"](spark, input_dir)
    assert_rows(
        lots_df.select("symbol", "deferred_loss"), [("UP", 0), ("DOWN", 0), ("DOWN", 2)]
    )
    assert_rows(captured_dfs[0].select("symbol").distinct(), [("DOWN",)])
