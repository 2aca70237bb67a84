"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The Bloom filter is capped at 2^20 64-bit words, regardless of the number of keys.
SIEVE_WORD_BITS = 20


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order``, with nulls sorting first."""
    return top_n_per_key(
        df, keys, [F.desc(column) for column in order], 1, "_place"
    ).drop("_place")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    place: str,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, with a 1-based row number in the column named by ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``count`` rows per task.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(place) <= count)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if neither shuffle is shared with another operator, such as an
    aggregation on the join keys just before or after the join. Adding the hash of the keys to the
    join condition gives the join its own partitioning, so skew handling applies in those cases too.
    """
    if mismatched_keys := [
        key for key in keys if df.schema[key].dataType != table.schema[key].dataType
    ]:
        raise TypeError(
            f"equal values of different types hash differently; cast these keys alike: {mismatched_keys}"
        )
    key_aliases = {key: f"_their_{key}" for key in keys}
    hash_condition = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    key_conditions = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in key_aliases.items()
    ]
    joined = df.join(
        table.withColumnsRenamed(key_aliases), [hash_condition, *key_conditions], how
    )
    return joined.drop(*key_aliases.values())


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows that match a row of ``keys_df`` on all its columns, using null-safe equality."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi", nulls_match=True)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    The Bloom filter is a broadcast table in which each key sets three bits of one word. The theoretical
    false positive rate is 1 in 2,000 for one million keys and 1 in 7 for fifteen million.
    """
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, {64 - SIEVE_WORD_BITS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright({hash_sql}, {offset}) & 63 AS int))"
            for offset in (0, 6, 12)
        )
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, for work that is expensive relative to its input size.

    AQE coalesces partitions by byte size, so it would merge these unless the partition count is explicit.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
