"""Test the command-line interface and its settings."""

from datetime import date

import pytest

from lotbook import Settings
from lotbook.cli import main
from lotbook.jobs import JOBS
from tests.compare import assert_matches_sql


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_run_saves_job_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "plan")
    main(
        [
            "run",
            "price_fetch_plan",
            awkward_dir,
            "--valuation-date",
            "2022-02-01",
            "--save",
            output_path,
        ]
    )
    assert_matches_sql(spark.read.parquet(output_path), awkward_dir, "price_fetch_plan")


def test_batch_stops_after_last_requested_stage(spark, awkward_dir, tmp_path):
    main(["batch", awkward_dir, "--output-dir", str(tmp_path), "--last", "extract"])
    assert [layer.name for layer in (tmp_path / "batch").iterdir()] == ["raw"]


@pytest.mark.parametrize(
    ("valued_on", "ends"),
    [
        (date(2022, 1, 1), [date(2021, 9, 30), date(2021, 12, 31)]),
        (date(2024, 6, 30), [date(2023, 12, 31), date(2024, 3, 31)]),
    ],
)
def test_quarter_ends_precede_valuation_date(valued_on, ends):
    assert Settings(valuation_date=valued_on).quarter_ends(2) == ends
