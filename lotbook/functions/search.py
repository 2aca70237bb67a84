"""Binary search over sorted array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of days in the years 1 through 9999.
CALENDAR_DAYS = 3_652_059


def search_sorted_right(
    sorted_array: Column, value: Column, max_length: int = CALENDAR_DAYS
) -> Column:
    """Count the elements <= ``value`` in a sorted array of at most ``max_length`` elements.

    Returns 0 if the array or the value is null.
    """

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([2**bit for bit in range(max_length.bit_length(), -1, -1)]),
        F.lit(0),
        advance,
    )
