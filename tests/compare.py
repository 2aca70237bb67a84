"""Comparing results, and running the cross-check SQL."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from lotbook import crosscheck
from lotbook.schemas import SCHEMAS

# The kinds of value that both engines' type names stand for. Widths are left to each engine.
TYPE_FAMILIES = {
    "text": {"string", "varchar"},
    "whole number": {"tinyint", "smallint", "int", "integer", "bigint", "hugeint"},
    "local time": {"timestamp_ntz", "timestamp"},
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with the folder's tables as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """The rows of one cross-check query."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(crosscheck.build_statement(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def _in_order(rows: Iterable[Sequence]) -> list[tuple]:
    def key(row: tuple) -> tuple:
        exact = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=key)


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Both have the same rows in any order: doubles up to noise, everything else exactly."""
    got, wanted = (
        _in_order(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for got_row, wanted_row in zip(got, wanted, strict=False):
        if got_row != wanted_row:
            assert got_row == tuple(
                map(_approx_if_float, wanted_row)
            ), f"{got_row} is not {wanted_row}"
    assert len(got) == len(wanted), f"{len(got)} rows are not {len(wanted)}"


def _type_category(data_type: object) -> str:
    name = str(data_type).lower().partition("(")[0]
    return next((kind for kind, names in TYPE_FAMILIES.items() if name in names), name)


def assert_matches_sql(
    result: DataFrame, data_dir: str, name: str, may_be_empty: bool = False
) -> None:
    """The result has the columns, kinds of type and rows of the cross-check query, and there are some."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(crosscheck.build_statement(name))
        wanted = list(
            zip(expected.columns, map(_type_category, expected.types), strict=True)
        )
        got = [
            (column, _type_category(data_type)) for column, data_type in result.dtypes
        ]
        assert got == wanted, f"{got} are not {wanted}"
        rows = expected.fetchall()
        assert rows or may_be_empty, f"{name} has no rows to compare"
        assert_rows(result, rows)
