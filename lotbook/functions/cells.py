"""Parsers that convert spreadsheet cell text to typed values."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotbook.schemas import STORED_DECIMAL

MAX_TEXT_LENGTH = 25

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NUMBER_PATTERN = r"-?\d+(\.\d+)?"

# Supported month-first trade date formats: Spark datetime pattern -> regex for the text it accepts.
_MONTH_FIRST_FORMATS = {
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    "M/d/yy": r"\d\d?/\d\d?/\d\d",
    "MMM d, yyyy": rf"[A-Za-z]{{3}} \d\d?, {_YEAR_PATTERN}",
}


@dataclass(frozen=True)
class CellType:
    """Parsing rules for one cell type. Both functions take the trimmed cell text.

    Attributes:
        parse: Returns the typed value, or null if the text is invalid.
        fault: Returns the error reason for invalid text.
    """

    parse: Callable[[Column], Column]
    fault: Callable[[Column], Column]


def _matches_pattern(text: Column, shape: str) -> Column:
    return text.rlike(rf"\A{shape}\z")


def _parse_iso_date(text: Column, shape: str = _ISO_DATE_PATTERN) -> Column:
    return F.when(_matches_pattern(text, shape), text.try_cast("date"))


def mixed_format_day(text: Column) -> Column:
    """Parse an ISO or month-first date, returning null for unsupported formats and invalid dates.

    A regex match selects a single parser, because each failed parse costs a JVM exception.
    """
    parsed_date = _parse_iso_date(text, rf"{_ISO_DATE_PATTERN}( {_TIME_PATTERN})?")
    for date_format, pattern in _MONTH_FIRST_FORMATS.items():
        parsed_date = parsed_date.when(
            _matches_pattern(text, pattern), F.try_to_date(text, date_format)
        )
    return parsed_date


def _strip_number_formatting(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("$")), F.lit(","))


def _parse_number(text: Column) -> Column:
    stripped = _strip_number_formatting(text)
    return F.when(
        _matches_pattern(stripped, _NUMBER_PATTERN), stripped.try_cast(STORED_DECIMAL)
    )


def _number_error_reason(text: Column) -> Column:
    return F.when(
        _matches_pattern(_strip_number_formatting(text), _NUMBER_PATTERN),
        "out_of_range",
    ).otherwise("bad_number")


def _make_text_type(convert: Callable[[Column], Column]) -> CellType:
    return CellType(
        parse=lambda text: F.when(F.length(text) <= MAX_TEXT_LENGTH, convert(text)),
        fault=lambda _: F.lit("too_long"),
    )


TEXT = _make_text_type(lambda text: text)
LOWER_TEXT = _make_text_type(F.lower)
UPPER_TEXT = _make_text_type(F.upper)
NUMBER = CellType(_parse_number, _number_error_reason)
ISO_DATE = CellType(_parse_iso_date, lambda _: F.lit("bad_date"))
MIXED_FORMAT_DATE = CellType(mixed_format_day, lambda _: F.lit("bad_date"))

TabLayout = Mapping[str, CellType]

TRADE_TAB: TabLayout = {
    "transaction_type": LOWER_TEXT,
    "account": TEXT,
    "symbol": UPPER_TEXT,
    "purchase_date": MIXED_FORMAT_DATE,
    "shares": NUMBER,
    "purchase_price": NUMBER,
    "sell_date": MIXED_FORMAT_DATE,
    "sell_price": NUMBER,
}
CASH_TAB: TabLayout = {"cash_date": ISO_DATE, "account": TEXT, "cash_amount": NUMBER}
