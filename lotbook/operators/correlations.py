"""Return correlations for selected pairs of symbols."""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import zero_if_negligible
from lotbook.operators.bars import compute_bar_returns
from lotbook.operators.keyed import lookup_join, all_not_null, top_n_per_key
from lotbook.operators.market import MIN_PAIRS
from lotbook.session import pickle_by_value
from lotbook.sources.scratch import materialize

PAIR_KEY = ["symbol_a", "symbol_b"]

# Target size (symbols times days) of a hash bucket. Each tile holds the histories of two buckets.
CELLS_PER_GROUP = 6_000_000
_HISTORY_COLUMNS = ["day", "span", "daily_return"]
_PAIR_BATCH_SIZE = 128


def _correlate_tile(pairs: pa.Table, histories: pa.Table) -> pa.Table:
    """Compute each pair's Pearson correlation over returns with matching start and end dates."""
    day_lists = histories["day"].combine_chunks()
    flat_days, flat_spans, flat_returns = (
        histories[name].combine_chunks().flatten().to_numpy()
        for name in _HISTORY_COLUMNS
    )
    unique_days, col_indices = np.unique(flat_days, return_inverse=True)
    # One row per history, plus a trailing all-zero row for symbols without a history.
    shape = (len(day_lists) + 1, len(unique_days) + 1)
    spans = np.zeros(shape, np.int32)
    returns = np.zeros(shape)
    row_indices = np.repeat(
        np.arange(len(day_lists)), day_lists.value_lengths().to_numpy()
    )
    spans[row_indices, col_indices], returns[row_indices, col_indices] = (
        flat_spans,
        flat_returns,
    )
    rows_a, rows_b = (
        pc.index_in(pairs[side], histories["symbol"])
        .fill_null(len(day_lists))
        .to_numpy()
        for side in PAIR_KEY
    )

    def deviations(rows: np.ndarray, overlap_mask: np.ndarray) -> np.ndarray:
        # Subtract the first overlapping return so that a constant series becomes exactly zero.
        return (
            returns[rows] - returns[rows, overlap_mask.argmax(axis=1)][:, None]
        ) * overlap_mask

    def co_moment(x: np.ndarray, y: np.ndarray, count: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", x, y) - x.sum(axis=1) * y.sum(axis=1) / count

    counts = np.zeros(len(pairs), np.int64)
    correlations = np.zeros(len(pairs))
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        spans_a = spans[rows_a[batch]]
        overlap_mask = (spans_a > 0) & (spans_a == spans[rows_b[batch]])
        a, b, count = (
            deviations(rows_a[batch], overlap_mask),
            deviations(rows_b[batch], overlap_mask),
            overlap_mask.sum(axis=1),
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            denominator = np.sqrt(co_moment(a, a, count) * co_moment(b, b, count))
            counts[batch], correlations[batch] = (
                count,
                co_moment(a, b, count) / denominator,
            )
    null_mask = (counts < MIN_PAIRS) | ~np.isfinite(correlations)
    pair_counts = pairs.select(PAIR_KEY).append_column("pairs", pa.array(counts))
    return pair_counts.append_column(
        "correlation", pa.array(correlations, mask=null_mask)
    )


def pair_correlations(pairs: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the number of paired returns and their correlation for each distinct symbol pair.

    Symbols are hashed into buckets, and each pair is assigned to the tile for its two buckets. A history is
    shuffled once per tile that needs it rather than once per pair, and tile size is bounded.

    Spark's size estimates ignore the growth from explode, so joins on exploded rows use explicit hints.
    """
    exploded_symbol = F.explode(F.array(*PAIR_KEY)).alias("symbol")
    num_symbols = (
        pairs.select(exploded_symbol).agg(F.approx_count_distinct("symbol")).first()[0]
    )
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_days = prices.agg(F.approx_count_distinct("bar_date")).first()[0]
    num_buckets = max(
        ceil(num_symbols * num_days / CELLS_PER_GROUP), ceil(sqrt(2 * parallelism))
    )
    bucket_a, bucket_b = (
        F.pmod(F.xxhash64(side), F.lit(num_buckets)) for side in PAIR_KEY
    )
    tile_id = (
        F.least(bucket_a, bucket_b) * num_buckets + F.greatest(bucket_a, bucket_b)
    ).alias("tile")

    span_columns = {
        "day": F.unix_date("bar_date"),
        "span": F.datediff("bar_date", "previous_date"),
    }
    returns = (
        compute_bar_returns(prices)
        .filter(all_not_null("previous_date"))
        .withColumns(span_columns)
    )
    returns_by_symbol = returns.groupBy("symbol").agg(
        F.collect_list(F.struct(*_HISTORY_COLUMNS)).alias("returns")
    )
    histories = returns_by_symbol.select(
        "symbol", *[f"returns.{name}" for name in _HISTORY_COLUMNS]
    )
    # Replicate histories only after the join to avoid sorting the exploded data twice.
    tiles_by_symbol = (
        pairs.select(tile_id, exploded_symbol)
        .distinct()
        .groupBy("symbol")
        .agg(F.collect_list("tile").alias("tiles"))
    )
    tile_histories = histories.join(tiles_by_symbol.hint("merge"), "symbol").select(
        F.explode("tiles").alias("tile"), *histories.columns
    )

    tiles = (
        pairs.select(tile_id, *PAIR_KEY)
        .distinct()
        .groupBy("tile")
        .cogroup(tile_histories.groupBy("tile"))
    )
    correlations = tiles.applyInArrow(
        pickle_by_value(_correlate_tile),
        "symbol_a string, symbol_b string, pairs long, correlation double",
    )
    return correlations.withColumn(
        "correlation", zero_if_negligible(F.col("correlation"))
    )


def top_holding_correlations(
    long_holdings: DataFrame, prices: DataFrame, top_n: int
) -> DataFrame:
    """Compute pairwise correlations among each account's ``top_n`` largest holdings."""
    top_holdings = top_n_per_key(
        long_holdings, ["account"], [F.desc("market_value"), "symbol"], top_n, "place"
    )
    account_symbols = materialize(
        top_holdings.groupBy("account").agg(
            F.sort_array(F.collect_list("symbol")).alias("symbols")
        )
    )
    pairs = account_symbols.select(
        "account", "symbols", F.posexplode("symbols").alias("index", "symbol_a")
    ).select(
        "account",
        "symbol_a",
        F.explode(F.slice("symbols", F.col("index") + 2, top_n)).alias("symbol_b"),
    )
    return lookup_join(pairs, pair_correlations(pairs, prices).hint("merge"), PAIR_KEY)
