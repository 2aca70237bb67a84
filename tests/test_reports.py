"""Tests for the star schema and the dashboard report."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from lotbook.operators import star
from lotbook.operators.dashboard import ADDITIVE_COLUMNS
from lotbook.plans import reports
from tests.compare import assert_matches_sql, run_reference_query
from tests.rows import INDEX, bar, buy, write_tables


def test_star_schema_preserves_rows_and_assigns_unique_surrogate_keys(
    spark, data_dir, kept
):
    facts_df = reports.build_star_schema(spark, data_dir, kept)
    assert_matches_sql(
        facts_df.drop("account_key", "symbol_key"), data_dir, "listed_facts"
    )
    for dimension in ("account", "symbol"):
        keys, values = zip(
            *facts_df.select(f"{dimension}_key", dimension).distinct().collect(),
            strict=True,
        )
        assert None not in keys
        assert len(keys) == len(set(keys)) == len(set(values))
        assert spark.read.parquet(
            f"{kept.output_dir}/star/dim_{dimension}"
        ).count() == len(keys)


def test_star_schema_rejects_fact_with_unmatched_foreign_key(
    spark, awkward_dir, monkeypatch
):
    original_with_keys = star.with_keys
    monkeypatch.setattr(
        star,
        "with_keys",
        lambda *args: original_with_keys(*args).withColumn(
            "date_key", F.col("date_key") * 7
        ),
    )
    with pytest.raises(ValueError, match="key that their dimension lacks"):
        reports.build_star_schema(spark, awkward_dir)


def test_dashboard_reconciles_with_account_summary(spark, data_dir):
    report_rows = reports.dashboard_report(spark, data_dir).collect()
    (total,) = [row for row in report_rows if row.line == "total"]
    (summary,) = [
        row
        for row in run_reference_query(data_dir, "account_summary")
        if row["account"] == "ROTH IRA"
    ]
    assert total.market_value == summary["total_value"]
    assert (total.total_pl, total.excess_pl) == (
        summary["total_pl"],
        summary["excess_pl"],
    )

    holdings = [row for row in report_rows if row.line == "holding"]
    assert Counter(row.section for row in holdings) == Counter(
        open=summary["open_symbols"], closed=summary["closed_symbols"]
    )
    detail_rows = holdings + [row for row in report_rows if row.section == "cash"]
    assert all(
        sum(row[column] for row in detail_rows) == total[column]
        for column in ADDITIVE_COLUMNS
    )
    assert sum(row.weight for row in detail_rows) == pytest.approx(1)


def test_dashboard_metrics_for_single_holding(spark, tmp_path, kept):
    input_dir = write_tables(
        tmp_path,
        portfolio=[
            buy("X", "2020-02-01", 9, 10),
            buy("X", "2020-02-01", 1, 10, kind="reinvestment"),
        ],
        prices=[
            *[
                bar("X", day, price)
                for day, price in (("2021-12-31", 11), ("2022-01-31", 12.1))
            ],
            *[
                bar(INDEX, day, level)
                for day, level in (
                    ("2020-02-01", 100),
                    ("2021-12-31", 120),
                    ("2022-01-31", 150),
                )
            ],
        ],
        cash=[{"account": "roth ira", "cash_date": "2021-12-31", "cash_amount": 121}],
    )
    (row,) = (
        reports.dashboard_report(spark, input_dir, kept)
        .filter("line = 'holding'")
        .collect()
    )
    assert row.dividends == 10
    metrics = (
        row.weight,
        row.total_return,
        row.benchmark_return,
        row.years_held,
        row.yearly_return,
    )
    assert metrics == pytest.approx((0.5, 0.21, 0.5, 2, 0.1))

    history = sorted(
        spark.read.parquet(f"{kept.output_dir}/dashboard/history").collect()
    )
    assert len(history) == 23
    assert history[-1] == (date(2021, 12, 31), 110, 121, 231, 100, 108, 2)
