"""Helpers that convert named conditions to flag labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_true_flags(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of all true conditions. Null conditions count as false."""
    empty_array = F.array().cast("array<string>")
    labels = [
        F.when(condition, F.array(F.lit(name))).otherwise(empty_array)
        for name, condition in conditions.items()
    ]
    return F.concat(*labels)


def first_true_flag(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
