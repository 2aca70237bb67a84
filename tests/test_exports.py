"""Tests for reading spreadsheet tab exports. The edge-case cell values are synthetic."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from lotbook.operators.running import MAX_GROUP_ROWS_CONF
from lotbook.plans.batch import (
    VENDOR_FILES,
    DailyBatch,
    clean_cash,
    clean_prices,
    extract_cash_tab,
)
from lotbook.sources.exports import read_tab
from lotbook.sources.layers import QUARANTINE
from lotbook.sources.records import ExportError, HeaderError
from tests.compare import assert_rows
from tests.rows import write_tables

HEADER = ["sheet_row", "cash_date", "account", "cash_amount"]
CELLS = [
    " ",
    "  padded\t",
    "-$1,234.50",
    'say "hi"',
    '"',
    '""',
    '",',
    '\0"\0',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "5\r",
    "\n",
    "\r\n\r\n",
    "#REF!",
    "null",
    "\\N",
    "年金 𝒳",
    "sheet_row",
    "x\nsheet_row,cash_date,account,cash_amount\ny",
    "long " * 20_000,
]


def write_export(
    base_dir: Path,
    file_name: str,
    header: list[str],
    rows: list,
    encoding: str = "utf-8",
    **dialect,
) -> str:
    path = base_dir / "raw_cash.csv" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows([header, *rows])
    return str(base_dir)


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_cell_values(spark, tmp_path, quoting, line_end):
    rows = [(row_number, cell, cell, cell) for row_number, cell in enumerate(CELLS)]
    input_dir = write_export(
        tmp_path, "tab.csv", HEADER, rows, quoting=quoting, lineterminator=line_end
    )
    assert_rows(read_tab(spark, input_dir, "raw_cash"), rows)


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    write_export(
        tmp_path,
        "plain.csv",
        HEADER,
        [(1, "a", "b", "c"), (2, "", "", ""), (), (3, *HEADER[1:])],
    )
    write_export(
        tmp_path,
        "Cash [2]+ 100%.csv",
        HEADER[::-1],
        [("f", "e", "d", 4)],
        encoding="utf-8-sig",
    )
    write_export(
        tmp_path,
        "with notes.csv",
        ["note", *HEADER, "note"],
        [("x", 5, "g", "h", "i", "y")],
    )
    input_dir = write_export(tmp_path, "no rows.csv", HEADER, [])
    expected = [
        (1, "a", "b", "c"),
        (2, None, None, None),
        (3, *HEADER[1:]),
        (4, "d", "e", "f"),
        (5, "g", "h", "i"),
    ]
    assert_rows(read_tab(spark, input_dir, "raw_cash"), expected)


@pytest.mark.parametrize("header", [HEADER[:-1], HEADER[1:], [*HEADER, "account"]])
def test_rejects_file_with_missing_or_duplicate_column(spark, tmp_path, header):
    write_export(tmp_path, "good.csv", HEADER, [(1, "a", "b", "c")])
    input_dir = write_export(tmp_path, "bad.csv", header, [HEADER])
    with pytest.raises(HeaderError, match="bad.csv"):
        read_tab(spark, input_dir, "raw_cash")


def test_rejects_parquet_tab_with_missing_column(spark, tmp_path):
    spark.range(1).toDF("sheet_row").write.parquet(str(tmp_path / "raw_cash.parquet"))
    with pytest.raises(HeaderError, match="cash_amount"):
        read_tab(spark, str(tmp_path), "raw_cash")


def test_second_extract_overwrites_layer_even_when_empty(spark, tmp_path, kept):
    assert (
        extract_cash_tab(
            spark,
            write_export(tmp_path / "one", "tab.csv", HEADER, [(1, "a", "b", "c")]),
            kept,
        ).count()
        == 1
    )
    empty_df = extract_cash_tab(
        spark, write_export(tmp_path / "two", "tab.csv", HEADER, []), kept
    )
    assert (empty_df.columns, empty_df.count()) == (HEADER, 0)


def test_preserves_records_and_order_across_input_splits(
    spark, tmp_path, kept, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 700)
    set_conf(MAX_GROUP_ROWS_CONF, 100)
    rows = [(cell, cell, cell) for cell in CELLS[:-1] * 10]
    write_export(tmp_path, "b.csv", HEADER[1:], rows[5:])
    input_dir = write_export(tmp_path, "a.csv", HEADER[1:], rows[:5])
    numbered_df = read_tab(
        spark, input_dir, "raw_cash", replace(kept, number_rows=True)
    )
    assert_rows(
        numbered_df, [(row_number, *row) for row_number, row in enumerate(rows, 1)]
    )


def test_rows_with_extra_cells_are_quarantined_or_rejected_not_truncated(
    spark, tmp_path, kept
):
    (tmp_path / "raw_cash.csv").write_text(
        "date,account,cash_amount\n2020-01-31,A,$1,234.50\n2020-02-29,A,5\n"
    )
    with pytest.raises(HeaderError, match="sheet_row, cash_date"):
        clean_cash(spark, str(tmp_path), kept)

    settings = replace(kept, headers=[("date", "cash_date")], number_rows=True)
    assert_rows(
        clean_cash(spark, str(tmp_path), settings), [(2, date(2020, 2, 29), "A", 5)]
    )
    quarantined_df = DailyBatch(spark, str(tmp_path), settings).layers.read(
        QUARANTINE, "cash_records"
    )
    assert_rows(quarantined_df.drop("file"), [(1, ["2020-01-31", "A", "$1", "234.50"])])
    with pytest.raises(ExportError, match="more cells"):
        read_tab(spark, str(tmp_path), "raw_cash", settings)


def test_rejects_stray_quote(spark, tmp_path):
    (tmp_path / "raw_cash.csv").write_text(
        f'{",".join(HEADER)}\n1,a,5" disk,c\n2,a,b,c\n'
    )
    with pytest.raises(ExportError, match="stray quote in record 1"):
        read_tab(spark, str(tmp_path), "raw_cash")


def test_reads_vendor_price_files_in_place_of_feeds(spark, tmp_path, kept):
    records_by_fetch_date = {
        "2022-01-04": [
            "2022-01-03,1,1,1,1,1,10,x",
            "2022-01-03,1,1,1,1,1e9,10,X",
            "2022-01-03,1,1,1,1,1,10, ",
        ],
        "2022-01-05": [
            "2022-01-03,2,2,2,2,2,20,X",
            "2022-01-03 00:00:00-05:00,3,NaN,,3,3,30,X",
            "x,1,1,1,1,1,1,X",
        ],
        "2022-01-06": [],
    }
    for fetch_date, records in records_by_fetch_date.items():
        path = tmp_path / VENDOR_FILES / fetch_date / "bars.csv"
        path.parent.mkdir(parents=True)
        path.write_text(
            "\n".join(["Date,Open,High,Low,Close,Adj Close,Volume,symbol", *records])
        )
    prices_df = clean_prices(spark, write_tables(tmp_path), kept)
    assert_rows(
        prices_df,
        [("X", date(2022, 1, 3), 3, None, None, 3, 3, 30, date(2022, 1, 5), 3)],
    )
    quarantined_rows = (
        DailyBatch(spark, str(tmp_path), kept)
        .layers.read(QUARANTINE, "prices")
        .collect()
    )
    assert sorted(Path(row.file).parent.name for row in quarantined_rows) == [
        "2022-01-04",
        "2022-01-04",
        "2022-01-05",
    ]
