"""Exact unigram model with add-one smoothing, the baseline for scores computed from approximate counts.

The vocabulary is unbounded. The most frequent words are broadcast to avoid join skew from hot keys;
counts for all other words are looked up with a join.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import to_list_array, lengths_to_offsets, segment_sums
from lotbook.llm.batches import (
    Columns,
    with_batch_columns,
    map_batches,
    slice_by_size,
    valid_utf8_text,
)
from lotbook.llm.rows import unique_column_name, with_row_ids
from lotbook.llm.words import Words, split_words, to_utf8_lines
from lotbook.operators.keyed import lookup_join
from lotbook.sources.scratch import materialize

MAX_BROADCAST_WORDS = 2**18
_MAX_BROADCAST_WORD_LENGTH = 64
# Words are never empty, so the empty token is safe to use as the end-of-sequence (EOS) marker.
_EOS_TOKEN = b""


def tokenize_lowercase(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing ASCII letters only."""
    return split_words(*to_utf8_lines(pc.ascii_lower(texts)))


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        tokens = [pa.array([_EOS_TOKEN], pa.large_binary())]
        counts = [[len(batch)]]
        for chunk in slice_by_size(batch["text"]):
            words = tokenize_lowercase(batch["text"][chunk])
            tokens.append(words.vocabulary)
            counts.append(np.bincount(words.codes))
        encoded = pa.concat_arrays(tokens).dictionary_encode()
        yield {
            "token": encoded.dictionary,
            "count": np.bincount(encoded.indices, np.concatenate(counts)).astype(
                np.int64
            ),
        }


def count_tokens(docs: DataFrame) -> DataFrame:
    """Compute and materialize the corpus-wide ``count`` per ``token``. Each text, even if null, adds one EOS token."""
    partial_counts = map_batches(
        docs.select(valid_utf8_text()), "token binary, count long", _count_batch_tokens
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _look_up_frequent_tokens(frequent_counts: pa.Table, texts: pa.Array) -> pa.Array:
    """Return each text's token count, aggregates over its frequent tokens, and list of remaining tokens."""
    words = tokenize_lowercase(texts)
    tokens = pa.concat_arrays(
        [words.vocabulary, pa.array([_EOS_TOKEN], pa.large_binary())]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(tokens) - 1)
    offsets = words.offsets + np.arange(len(words.offsets))
    indices = pc.index_in(frequent_counts["token"], tokens)
    counts = np.zeros(len(tokens), np.int64)
    counts[indices.drop_null().to_numpy()] = (
        frequent_counts["count"].filter(indices.is_valid()).to_numpy()
    )
    is_rare = (counts == 0)[codes]
    rare_tokens = to_list_array(
        tokens.take(codes[is_rare]), lengths_to_offsets(segment_sums(is_rare, offsets))
    )
    columns = [
        np.diff(offsets),
        segment_sums(~is_rare, offsets),
        segment_sums(np.log10(counts + 1)[codes], offsets),
        rare_tokens,
    ]
    return pa.StructArray.from_arrays(columns, ["tokens", "known", "logs", "rare"])


def score_unigrams(
    docs: DataFrame, counts: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Replace ``text`` with ``n_known``, ``train_tokens`` and ``base_score``, using the output of ``count_tokens``.

    The score is the sum of ``log10((count + 1) / (train_tokens + distinct tokens + 1))`` over a text's words
    and its EOS token; ``n_known`` counts those in the vocabulary. Null text is treated as empty. All rows are
    preserved, including duplicates, and existing columns with these names are overwritten.
    """
    level = F.when(
        F.length("token") <= _MAX_BROADCAST_WORD_LENGTH, F.floor(4 * F.log2("count"))
    ).otherwise(-1)
    histogram = counts.groupBy(level.alias("level")).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")
    )
    histogram = sorted(histogram.collect(), reverse=True)
    n_tokens = sum(row.tokens for row in histogram)
    n_distinct = sum(row.words for row in histogram)
    cumulative_words = zip(
        histogram, accumulate(row.words for row in histogram), strict=True
    )
    is_frequent = level > max(
        (
            row.level
            for row, n_words in cumulative_words
            if n_words > max_broadcast_words
        ),
        default=-1,
    )
    frequent_counts = (
        counts.filter(is_frequent)
        .toArrow()
        .cast(pa.schema({"token": pa.large_binary(), "count": pa.int64()}))
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        frequent_counts.combine_chunks()
    )

    id_col, frequent_col, rare_col = (
        unique_column_name(docs, name) for name in ("_row", "_head", "_tail")
    )
    schema = f"{frequent_col} struct<tokens: long, known: long, logs: double, rare: array<binary>>"
    partial_scores = with_batch_columns(
        docs,
        schema,
        lambda texts: {
            frequent_col: _look_up_frequent_tokens(broadcast_counts.value, texts)
        },
    )
    indexed = with_row_ids(partial_scores.drop("text"), id_col)
    rare_counts = lookup_join(
        indexed.select(id_col, F.explode(f"{frequent_col}.rare").alias("token")),
        counts.filter(~is_frequent),
        ["token"],
    )
    rare_sums = F.struct(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )
    joined = indexed.join(
        rare_counts.groupBy(id_col).agg(rare_sums.alias(rare_col)), id_col, "left"
    )

    n_known, log_count_sum = (
        F.col(frequent_col)[name] + F.coalesce(F.col(rare_col)[name], F.lit(0))
        for name in ("known", "logs")
    )
    score = log_count_sum - F.col(frequent_col)["tokens"] * math.log10(
        n_tokens + n_distinct + 1
    )
    output_columns = {
        "n_known": n_known,
        "train_tokens": F.lit(n_tokens).cast("long"),
        "base_score": score,
    }
    return joined.withColumns(output_columns).drop(id_col, frequent_col, rare_col)
