"""Calendar months as consecutive integer indexes, for cheap grouping, iteration and joins."""

from datetime import date

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Mean length of a Gregorian year, and the conventional number of trading days per year.
DAYS_PER_YEAR = 365.2425
TRADING_DAYS_PER_YEAR = 252


def month_number(date_col: Column | str) -> Column:
    """Return a date's month index: the number of whole months since the start of year 0."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given index."""
    return F.add_months(F.lit(date(1970, 1, 1)), month_index - 1970 * 12)


def month_end(month_index: Column) -> Column:
    """Return the last day of the month with the given index."""
    return F.last_day(month_start(month_index))


def months_until_next(month_col: str, window: WindowSpec, end_date: date) -> Column:
    """Return the month indexes for which a row is effective.

    The range stops before the next row's month. For the last row, it runs through the month of ``end_date``.
    """
    last_month = F.coalesce(
        F.lead(month_col).over(window) - 1, month_number(F.lit(end_date))
    )
    return F.sequence(month_col, last_month)
