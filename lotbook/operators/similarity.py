"""Set similarity join to find accounts that bought nearly the same symbols.

Accounts with identical symbol sets are first deduplicated into one set. MinHash LSH banding then
generates candidate pairs, so collisions depend on set similarity rather than on symbol popularity.
Candidates that pass the size and bitmap filters (Sandes et al., 2020) are verified exactly.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import coalesce_zero
from lotbook.operators.keyed import lookup_join, all_not_null, spread
from lotbook.operators.trades import get_account_movements
from lotbook.schemas import HOLDING_KEY
from lotbook.sources.scratch import materialize

# Join keys with more right-side rows than this are salted across several tasks.
TILE_ROWS = 500
# Probability of missing a pair exactly at the threshold; it drops sharply for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-4
# Use the longest band that gives a pair at the threshold at least this collision probability.
_BAND_COLLISION_PROBABILITY = 0.1
_MAX_BAND_ROWS = 16
_BITMAP_WORDS = 2


def _add_side_suffix(df: DataFrame, side: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{side}" for name in columns})


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, right_id: str
) -> DataFrame:
    """Run a salted many-to-many join. On both sides, ``crowd`` is an upper bound on right rows per key."""
    num_tiles = F.ceil(F.col("crowd") / TILE_ROWS)
    replicated_left = left.withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))
    )
    salted_right = right.withColumn("tile", F.pmod(F.xxhash64(right_id), num_tiles))
    join_keys = [key, "tile"]
    return (
        spread(replicated_left, join_keys)
        .join(spread(salted_right, join_keys), join_keys)
        .drop("tile", "crowd")
    )


def _compute_fingerprints(bought: DataFrame) -> DataFrame:
    """Compute the size, 128-bit hash and bitmap of each account's symbol set."""
    bit_index = F.pmod(F.xxhash64("symbol"), F.lit(64 * _BITMAP_WORDS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    words = [
        coalesce_zero(F.bit_xor(F.when(F.floor(bit_index / 64) == word, mask)))
        for word in range(_BITMAP_WORDS)
    ]
    hash_parts = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "symbol"))) for seed in range(2)
    ]
    return bought.groupBy("account").agg(
        F.count("*").alias("size"),
        F.concat_ws("-", *hash_parts).alias("set"),
        F.array(*words).alias("bitmap"),
    )


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    """Return ``size * ratio`` rounded up to an integer."""
    return F.ceil(size * ratio.numerator / ratio.denominator)


def find_band_collisions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set pair and colliding LSH band. Expects ``set``, ``size``, ``bitmap`` and ``symbol``."""
    rows_per_band = max(
        count
        for count in range(1, _MAX_BAND_ROWS + 1)
        if count == 1 or threshold**count >= _BAND_COLLISION_PROBABILITY
    )
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE)
        / math.log(max(1 - threshold**rows_per_band, FALSE_NEGATIVE_RATE))
    )
    minhashes = [
        F.min(F.xxhash64("hash", "band", F.lit(row))) for row in range(rows_per_band)
    ]
    words = {f"word_{word}": F.col("bitmap")[word] for word in range(_BITMAP_WORDS)}
    buckets = materialize(
        spread(members, ["set"])
        .withColumns({"hash": F.xxhash64("symbol"), **words})
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("set", "size", *words, "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .select("bucket", "set", "size", F.array(*words).alias("bitmap"))
    )
    bucket_sizes = (
        buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    shared_buckets = materialize(lookup_join(buckets, bucket_sizes, ["bucket"]))
    left, right = (
        _add_side_suffix(shared_buckets, side, "set", "size", "bitmap") for side in "ab"
    )
    is_ordered_pair = F.struct("size_b", "set_b") < F.struct("size_a", "set_a")
    return _tiled_join(left, right, "bucket", "set_b").filter(is_ordered_pair)


def _find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets that may meet the threshold; ``set_b`` is never larger than ``set_a``."""
    combined_size = F.col("size_a") + F.col("size_b")
    # Convert the Jaccard threshold to a minimum overlap, as a fraction of the pair's combined size.
    required_overlap = _min_overlap(combined_size, threshold / (1 + threshold))
    # Each symbol flips one bit, so the Hamming distance is a lower bound on the symmetric difference size.
    hamming_distance = sum(
        F.bit_count(F.col("bitmap_a")[word].bitwiseXOR(F.col("bitmap_b")[word]))
        for word in range(_BITMAP_WORDS)
    )
    is_candidate = (F.col("size_b") >= required_overlap) & (
        hamming_distance <= combined_size - 2 * required_overlap
    )
    return (
        find_band_collisions(members, threshold)
        .filter(is_candidate)
        .select("set_a", "set_b", combined_size.alias("sizes"))
        .distinct()
    )


def _find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the exact overlap of each candidate pair and keep those that meet the threshold."""
    symbols = members.select("set", "symbol")
    intersection_size = F.col("shared_symbols")
    union_size = F.col("sizes") - intersection_size
    smaller_set_symbols = _find_candidate_pairs(members, threshold).join(
        _add_side_suffix(symbols, "b", "set"), "set_b"
    )
    return (
        lookup_join(
            smaller_set_symbols,
            _add_side_suffix(symbols, "a", "set"),
            ["set_a", "symbol"],
            "left_semi",
        )
        .groupBy("set_a", "set_b", "sizes")
        .agg(F.count("*").alias("shared_symbols"))
        .filter(intersection_size >= _min_overlap(union_size, threshold))
        .select(
            "set_a",
            "set_b",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def find_similar_accounts(
    ledger: DataFrame, threshold: Fraction, min_symbols: int
) -> DataFrame:
    """Return account pairs whose purchased symbols have a Jaccard similarity of at least ``threshold``.

    Every returned pair is verified exactly. At most about ``FALSE_NEGATIVE_RATE`` of qualifying pairs are missed.
    """
    purchases = get_account_movements(ledger).filter(
        ~F.col("is_sale") & all_not_null("symbol")
    )
    account_symbols = materialize(purchases.select(*HOLDING_KEY).distinct())
    accounts = materialize(
        _compute_fingerprints(account_symbols).filter(F.col("size") >= min_symbols)
    )
    sets = accounts.groupBy("set", "size", "bitmap").agg(
        F.min("account").alias("account"), F.count("*").alias("crowd")
    )
    members = materialize(
        lookup_join(account_symbols, sets.drop("crowd"), ["account"]).drop("account")
    )

    self_pairs = sets.filter(F.col("crowd") > 1).select(
        "set", "set", "size", F.lit(1.0)
    )
    return _expand_to_account_pairs(
        _find_similar_sets(members, threshold).union(self_pairs), accounts, sets
    )


def _expand_to_account_pairs(
    set_pairs: DataFrame, accounts: DataFrame, sets: DataFrame
) -> DataFrame:
    """Expand pairs of symbol sets into the corresponding account pairs."""
    account_sets = accounts.select("account", "set")
    account_counts = sets.select("set", "crowd")
    left = lookup_join(
        set_pairs, _add_side_suffix(account_counts, "b", "set"), ["set_b"]
    )
    left = left.join(_add_side_suffix(account_sets, "a", "account", "set"), "set_a")
    right = _add_side_suffix(
        lookup_join(account_sets, account_counts, ["set"]), "b", "account", "set"
    )
    return (
        _tiled_join(left, right, "set_b", "account_b")
        .filter(
            (F.col("set_a") != F.col("set_b"))
            | (F.col("account_a") < F.col("account_b"))
        )
        .select(
            F.least("account_a", "account_b").alias("account_a"),
            F.greatest("account_a", "account_b").alias("account_b"),
            "shared_symbols",
            "similarity",
        )
    )
