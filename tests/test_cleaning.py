"""Test parsing and validation of spreadsheet cells and feed prices. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from lotbook.functions import cells
from lotbook.operators import cleaning
from tests.compare import assert_rows
from tests.rows import bar, create_df

DAY = date(2020, 1, 5)
VALID_DATES = [
    "1/5/2020",
    "01/05/2020",
    "1/5/20",
    " 2020-01-05 ",
    "2020-01-05 23:59:59",
    "Jan 5, 2020",
    "Jan 05, 2020",
]
INVALID_DATES = [
    "2/30/2020",
    "2021-02-29",
    "13/1/2020",
    "1/5/202",
    "1/5/20200",
    "2020-1-5",
    "2020-01-05T09:30:00",
    "2020-01-05 24:00:00",
    "2020-01-05\n",
    "0000-01-01",
    "January 5, 2020",
    "Foo 5, 2020",
    "١/٥/٢٠٢٠",
]
NUMBERS = {
    "12": "12",
    "-$1,234.50": "-1234.5",
    "0.68445": "0.6845",
    "-0.00005": "-0.0001",
    "99999999.99994": "99999999.9999",
    "0" * 50 + "7": "7",
    "1.00004" + "9" * 50: "1",
}

# Per cell type: the parsed value of each valid input and the rejection reason for each invalid input.
CASES = {
    "mixed day": (
        cells.MIXED_FORMAT_DATE,
        {
            **dict.fromkeys(VALID_DATES, DAY),
            "12/31/99": date(2099, 12, 31),
            "2/29/2020": date(2020, 2, 29),
        },
        dict.fromkeys(INVALID_DATES, "bad_date"),
    ),
    "iso day": (
        cells.ISO_DATE,
        {"2020-01-05": DAY},
        dict.fromkeys(["1/5/2020", "2020-01-05 09:30:00", "2020-01"], "bad_date"),
    ),
    "number": (
        cells.NUMBER,
        {text: Decimal(value) for text, value in NUMBERS.items()},
        {
            **dict.fromkeys(
                ["15 sh", "1e3", "+1", "$", "1.2.3", "€12,50", "NaN", "\t1", "1\n"],
                "bad_number",
            ),
            **dict.fromkeys(
                ["99999999.99995", "-100,000,000", "9" * 60], "out_of_range"
            ),
        },
    ),
    "symbol": (
        cells.UPPER_TEXT,
        {" brk.b ": "BRK.B", "𝒳" * 25 + " ": "𝒳" * 25},
        {"x" * 26: "too_long"},
    ),
}


@pytest.mark.parametrize(("cell_type", "values", "faults"), CASES.values(), ids=CASES)
def test_cell_is_parsed_or_rejected_with_reason(spark, cell_type, values, faults):
    values = {**values, None: None, "": None, "  ": None}
    texts = [*values, *faults]
    raw_df = create_df(spark, "raw_cash", [{"account": text} for text in texts]).select(
        "sheet_row", "account"
    )
    column_types = {"account": cell_type}

    validated_df = cleaning.validate_tab(raw_df, column_types)
    assert_rows(cleaning.get_accepted_rows(validated_df), enumerate(values.values(), 1))
    assert_rows(
        cleaning.get_rejected_rows(validated_df), enumerate(faults, len(values) + 1)
    )
    assert_rows(
        cleaning.get_invalid_cells(raw_df, column_types).select("cell", "reason"),
        faults.items(),
    )


def test_feed_prices_are_cast_from_shortest_decimal_representation(spark):
    prices = [
        1.00005,
        0.12344999,
        float("nan"),
        float("-inf"),
        None,
        99999999.99995,
        -1e9,
    ]
    validated_df = cleaning.validate_bars(
        create_df(spark, "price_feed", [bar("X", DAY, price) for price in prices])
    )
    expected = [Decimal("1.0001"), Decimal("0.1234"), None, None, None]
    assert_rows(
        cleaning.get_accepted_rows(validated_df).select("delivery_id", "low_price"),
        enumerate(expected, 1),
    )
    assert_rows(
        cleaning.get_rejected_rows(validated_df).select("delivery_id", "low_price"),
        enumerate(prices[5:], 6),
    )
