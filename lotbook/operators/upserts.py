"""Change detection for upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.flags import first_true_flag
from lotbook.operators.keyed import all_not_null


def mark_unchanged(df: DataFrame) -> DataFrame:
    """Mark a table's initial rows as unchanged, before any upsert is applied."""
    return df.withColumn("outcome", F.lit("unchanged"))


def detect_changes(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return new and changed source rows, with ``outcome`` set to ``inserted`` or ``updated``.

    Both sides must have one row per key. Value comparison is null-safe.
    """
    values = F.struct(*[name for name in source.columns if name not in keys])
    # Semi-join first so a small source only needs a scan of the target; an outer join would shuffle all of it.
    existing = target.join(source, list(keys), "left_semi").select(
        *keys, values.alias("stored")
    )
    joined = source.join(existing, list(keys), "left")
    outcome = first_true_flag(
        {"inserted": ~all_not_null("stored"), "updated": values != F.col("stored")}
    )
    return joined.select(*source.columns, outcome.alias("outcome")).filter(
        all_not_null("outcome")
    )
