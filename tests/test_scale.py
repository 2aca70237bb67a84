"""Tests for the operators that spread skewed keys across tasks and avoid scanning unneeded rows."""

import re
from datetime import date
from itertools import takewhile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotbook import Settings
from lotbook.jobs import JOBS
from lotbook.operators import performance
from lotbook.operators.benchmark import get_benchmark_series
from lotbook.operators.keyed import last_per_key, lookup_join
from lotbook.operators.running import (
    MAX_GROUP_ROWS_CONF,
    after,
    before,
    running_max,
    running_min,
    numbered,
    apply_running_windows,
    total,
)
from lotbook.plans import reports
from lotbook.plans.inputs import InputTables
from lotbook.sources.scratch import materialize
from tests.compare import assert_rows
from tests.rows import bar, write_tables

NUM_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0. `day` and `value` contain duplicates and nulls."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 997) AS key",
        "nullif(pmod(hash(id), 5), 0) AS day",
        "nullif(CAST(hash(id, 1) % 50 AS decimal(12,4)), 0) AS value",
    )


@pytest.mark.parametrize("max_group_rows", [500, 1_000_000])
@pytest.mark.parametrize(("sweep", "direction"), [(before, F.asc), (after, F.desc)])
def test_running_aggregates_match_native_window(
    skewed, set_conf, max_group_rows, sweep, direction
):
    set_conf(MAX_GROUP_ROWS_CONF, max_group_rows)
    running_aggs = {
        "sum": total("value"),
        "max": running_max(F.struct("value", "id")),
        "min": running_min("value"),
    }
    result_df = apply_running_windows(
        skewed, ["key"], sweep(["day", "id"], **running_aggs)
    )

    window = Window.partitionBy("key").orderBy(direction("day"), direction("id"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    native_aggs = [F.sum("value"), F.max(F.struct("value", "id")), F.min("value")]
    assert_rows(
        result_df,
        skewed.select("*", *[aggregate.over(window) for aggregate in native_aggs]),
    )


def test_skewed_group_is_split_across_partitions(skewed, set_conf):
    set_conf(MAX_GROUP_ROWS_CONF, 500)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    result_df = apply_running_windows(
        skewed, ["key"], before(["day", "id"], earlier=total(F.lit(1)))
    )
    partition_counts = (
        result_df.groupBy(F.spark_partition_id()).agg(F.count("earlier")).collect()
    )
    assert max(row_count for _, row_count in partition_counts) < NUM_ROWS / 4


def test_lookup_join_allows_aqe_skew_join_between_aggregations(
    skewed, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    counts_df = skewed.groupBy("key").count()
    result_df = (
        lookup_join(skewed, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    assert_rows(result_df, skewed.groupBy("key").agg(F.sum("id") * F.count("*")))
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_join_is_null_safe_only_when_enabled_and_rejects_mismatched_key_types(
    skewed,
):
    days_df = skewed.select("day").distinct()
    assert (
        lookup_join(skewed, days_df, ["day"]).count()
        < lookup_join(skewed, days_df, ["day"], nulls_match=True).count()
        == NUM_ROWS
    )
    with pytest.raises(TypeError, match="day"):
        lookup_join(skewed, days_df.select(F.col("day").cast("long")), ["day"])


def test_last_per_key_partially_deduplicates_before_shuffle(skewed, capsys):
    last_per_key(skewed, ["key"], ["day", "id"]).explain()
    assert "1, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("count", [0, 1, NUM_ROWS])
def test_row_numbers_are_consecutive_across_partitions(spark, set_conf, count):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = numbered(spark.range(0, 7 * count, 7), [F.desc("id")], "number")
    assert_rows(numbered_df, enumerate(reversed(range(0, 7 * count, 7)), 1))


def test_benchmark_filter_is_pushed_down_and_matches_all_symbol_variants(
    spark, tmp_path, capsys
):
    variants = ["SPX", "spx ", "  Spx", "ſpx"]
    bars = [
        bar(symbol, date(2021, 1, day), 1)
        for day, symbol in enumerate([*variants, "SPXL", "ASPX", None], 1)
    ]
    benchmark_df = get_benchmark_series(
        InputTables(spark, write_tables(tmp_path, prices=bars), Settings()).prices,
        " spx",
    )
    assert benchmark_df.count() == len(variants)
    benchmark_df.explain("formatted")
    assert "StringStartsWith(symbol,S)" in capsys.readouterr().out


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    InputTables(spark, sample_dir, Settings()).trades.select("symbol").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThan(shares,0.0000)" in plan
    assert "trade_id" not in plan


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def find_input_subplans(plan: str, node_name: str) -> list[str]:
    """Return the plan text beneath each node whose name starts with `node_name`."""
    lines = [(re.match(r"[ :+-]*", line).end(), line) for line in plan.splitlines()]
    node_indices = [
        i for i, (depth, line) in enumerate(lines) if line[depth:].startswith(node_name)
    ]
    return [
        "\n".join(
            line for _, line in takewhile(lambda x: x[0] > lines[i][0], lines[i + 1 :])
        )
        for i in node_indices
    ]


def test_single_account_jobs_filter_ledger_and_prices_early(
    spark, awkward_dir, plan_of
):
    settings = Settings()
    inputs = InputTables(spark, awkward_dir, settings, settings.account)
    quarterly_plan = plan_of(
        performance.compute_totals_as_of(
            inputs.ledger, inputs.prices, "^GSPC", settings.quarter_ends(12)
        )
    )
    for plan in (
        quarterly_plan,
        plan_of(JOBS["daily_portfolio_value"](spark, awkward_dir)),
    ):
        assert {
            "StringStartsWith(account,R)" in scan
            for scan in find_file_scans(plan, "portfolio")
        } == {True}
        assert {
            "LeftSemi" in subplan for subplan in find_input_subplans(plan, "Window")
        } == {True}
    assert {
        "Aggregate" in subplan or "Window" in subplan
        for subplan in find_input_subplans(quarterly_plan, "Generate")
    } == {True}


def test_dashboard_filters_account_and_symbols_once(
    spark, awkward_dir, plan_of, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        reports, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    reports.dashboard_report(spark, awkward_dir)
    ledger_plan, prices_plan, amounts_plan = map(plan_of, captured_dfs)
    assert "StringStartsWith(account,R)" in ledger_plan and "LeftSemi" in prices_plan
    assert not find_file_scans(
        prices_plan + amounts_plan, "portfolio"
    ) and not find_file_scans(amounts_plan, "prices")


def test_lots_and_sales_are_each_scanned_once_without_extra_benchmark_scan(
    spark, awkward_dir, plan_of
):
    inputs = InputTables(spark, awkward_dir, Settings())
    totals_df = performance.compute_holding_totals(
        inputs.ledger, inputs.prices, "^GSPC", date(2022, 2, 1)
    )
    assert len(find_file_scans(plan_of(totals_df), "portfolio")) == 2
    assert not find_file_scans(
        plan_of(JOBS["portfolio_metrics_by_account"](spark, awkward_dir)), "portfolio"
    )
    for job_name, expected_scans in {
        "benchmark_gain_nearest_day": 0,
        "time_weighted_return": 1,
        "price_gaps": 1,
    }.items():
        assert (
            len(find_file_scans(plan_of(JOBS[job_name](spark, awkward_dir)), "prices"))
            == expected_scans
        )


@pytest.mark.parametrize(
    "name", ["portfolio_metrics", "portfolio_metrics_all_accounts"]
)
def test_views_push_down_missing_symbol_filter_to_parquet(
    spark, awkward_dir, plan_of, name
):
    ledger_scans = find_file_scans(plan_of(JOBS[name](spark, awkward_dir)), "portfolio")
    assert sorted(
        "Or(IsNull(symbol),LessThan(symbol,!))" in scan for scan in ledger_scans
    ) == [False, False, True]


@pytest.mark.parametrize(
    "name", ["benchmark_gain_nearest_day", "price_gaps", "sale_timing"]
)
def test_jobs_do_not_explode_date_ranges(spark, awkward_dir, plan_of, name):
    assert not re.search(
        "sequence|array_repeat", plan_of(JOBS[name](spark, awkward_dir))
    )
