"""Test daily batch reruns, resumption and partial failures."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lotbook.plans import batch as batch_jobs
from lotbook.plans.batch import STAGES, DailyBatch
from lotbook.plans.performance import (
    open_holdings,
    portfolio_metrics,
    portfolio_metrics_all_accounts,
)
from lotbook.plans.reports import dashboard_report
from lotbook.plans.views import ALL_ACCOUNTS_VIEW, METRICS_VIEW
from lotbook.schemas import SCHEMAS, WAREHOUSE_TABLES
from lotbook.sources.catalog import Database
from lotbook.sources.layers import CLEAN, QUARANTINE, RAW
from tests.compare import assert_rows, run_reference_query
from tests.rows import INDEX, bar, buy, write_tables

FETCHED = {"fetched_at": "2022-01-31"}


def write_inputs(input_dir, shares="10"):
    return write_tables(
        input_dir,
        raw_portfolio=[
            buy("x", "2/1/2019", shares, "$1"),
            buy("X", "10/1/2019", "many", "1"),
        ],
        raw_cash=[
            {"cash_date": "2020-01-31", "account": "Roth IRA", "cash_amount": shares}
        ],
        price_feed=[
            bar("X", day, 2.0, **FETCHED)
            for day in ("2019-01-31", "2019-02-01", "2022-01-31")
        ],
        index_feed=[
            bar(INDEX, day, 5.0, **FETCHED)
            for day in ("2019-01-29", "2019-01-30", "2022-01-31")
        ],
    )


def read_warehouse_tables(batch: DailyBatch) -> dict[str, list]:
    return {
        name: sorted(batch.database.read(name).collect()) for name in WAREHOUSE_TABLES
    }


@pytest.fixture
def loaded(spark, tmp_path, kept):
    batch = DailyBatch(spark, write_inputs(tmp_path / "monday"), kept)
    batch.run()
    return batch


def test_layers_and_warehouse_tables_have_expected_schemas_and_rows(loaded):
    raw_columns = set(loaded.layers.read(RAW, "prices").columns)
    assert raw_columns > {"Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"}
    assert_rows(
        loaded.layers.read(QUARANTINE, "portfolio").select("sheet_row", "shares"),
        [(2, "many")],
    )
    assert {
        name: len(rows) for name, rows in read_warehouse_tables(loaded).items()
    } == {"portfolio": 1, "cash": 1, "prices": 4}
    assert all(
        loaded.database.read(name).schema == SCHEMAS[name] for name in WAREHOUSE_TABLES
    )


def test_stage_by_stage_run_matches_full_run(spark, tmp_path, kept, loaded):
    expected = read_warehouse_tables(loaded)
    for stage in STAGES:
        spark.sql("DROP DATABASE IF EXISTS lotbook CASCADE")
        DailyBatch(spark, str(tmp_path / "monday"), kept).run(first=stage, last=stage)
    assert read_warehouse_tables(loaded) == expected


def shares_in_views(spark) -> list:
    return [
        spark.table(f"lotbook.{view}").first().current_shares
        for view in (METRICS_VIEW, ALL_ACCOUNTS_VIEW)
    ]


def test_views_reflect_latest_load_regardless_of_publishing_job(
    spark, tmp_path, kept, loaded
):
    assert shares_in_views(spark) == [10, 10]
    for job in (portfolio_metrics, portfolio_metrics_all_accounts):
        spark.sql(f"DROP VIEW lotbook.{job.__name__}")
        job(
            spark,
            str(tmp_path / "monday"),
            replace(kept, warehouse_dir=loaded.warehouse_dir),
        )
    DailyBatch(spark, write_inputs(tmp_path / "tuesday", shares="25"), kept).run(
        last="load"
    )
    assert shares_in_views(spark) == [25, 25]


def test_dashboard_for_another_account_does_not_modify_views(
    spark, tmp_path, kept, loaded
):
    joint_settings = replace(kept, warehouse_dir=loaded.warehouse_dir, account="Joint")
    dashboard_report(spark, str(tmp_path / "monday"), joint_settings)
    assert shares_in_views(spark) == [10, 10]


def test_publish_completes_interrupted_table_swap(
    spark, tmp_path, kept, loaded, monkeypatch
):
    batch = DailyBatch(spark, write_inputs(tmp_path / "tuesday", shares="25"), kept)
    attach_calls = iter([Database.attach])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Database, "attach", lambda *args: next(attach_calls)(*args))
        batch.run()
    batch.run(first="publish")
    assert read_warehouse_tables(loaded)["cash"][0].cash_amount == 25


def test_live_views_use_query_date_and_reflect_latest_batch(spark, awkward_dir, kept):
    snapshots_df = batch_jobs.publish_live_views(spark, awkward_dir, kept)
    (today,) = snapshots_df.select("read_on").distinct().first()

    def get_snapshot(stage: str, view_name: str):
        return snapshots_df.filter(
            f"stage = '{stage}' AND view_name = '{view_name}'"
        ).select(snapshots_df.columns[3:])

    for view_name, job in (
        ("one_account", portfolio_metrics),
        ("all_accounts", portfolio_metrics_all_accounts),
    ):
        assert_rows(
            get_snapshot("before", view_name),
            job(spark, awkward_dir, replace(kept, valuation_date=today)),
        )
    after_df = get_snapshot("after", "one_account").drop("avg_unr_yrs_held")
    assert_rows(
        after_df,
        [
            [row[name] for name in after_df.columns]
            for row in run_reference_query(awkward_dir, "daily_batch")
        ],
    )


def test_load_failure_on_one_table_leaves_all_tables_unchanged(
    spark, tmp_path, kept, loaded, monkeypatch
):
    tables_before = read_warehouse_tables(loaded)
    original_numbered = batch_jobs.numbered

    def fail_on_prices(df, order, name):
        numbered_df = original_numbered(df, order, name)
        return (
            numbered_df.withColumn("volume", F.raise_error("disk full").cast("long"))
            if name == "prices_id"
            else numbered_df
        )

    monkeypatch.setattr(batch_jobs, "numbered", fail_on_prices)
    monkeypatch.setattr(
        DailyBatch, "publish", lambda _: pytest.fail("a stage ran after the failure")
    )
    with pytest.raises(Exception, match="disk full"):
        DailyBatch(spark, write_inputs(tmp_path / "tuesday", shares="25"), kept).run()
    assert read_warehouse_tables(loaded) == tables_before
    warehouse_settings = replace(kept, warehouse_dir=loaded.warehouse_dir)
    assert_rows(
        open_holdings(spark, str(tmp_path / "tuesday"), warehouse_settings),
        [("ROTH IRA", "X", 10, 1)],
    )


def test_failed_extract_stops_the_run(spark, tmp_path, kept):
    batch = DailyBatch(spark, str(tmp_path / "nothing"), kept)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        batch.run()
    assert not (tmp_path / "output" / "batch" / CLEAN).exists()


def test_price_history_respects_benchmark_start_and_exclusive_end(
    spark, tmp_path, kept
):
    settings = replace(
        kept,
        benchmark="idx",
        benchmark_start=date(2019, 1, 29),
        feed_end=date(2022, 1, 31),
    )
    history_df = batch_jobs.extract_price_history(
        spark, write_inputs(tmp_path), settings
    )
    expected = [
        ("X", date(2019, 2, 1)),
        ("IDX", date(2019, 1, 29)),
        ("IDX", date(2019, 1, 30)),
    ]
    assert_rows(history_df.select("symbol", "bar_date"), expected)
