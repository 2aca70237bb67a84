"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Tokens are a text's words, with ASCII letters lowercased, plus an end-of-sequence (EOS) token. All training
n-grams are counted without pruning, so the filter grows with the corpus. Small filters are broadcast. Larger
filters stay sharded and the n-grams are shuffled to them; both strategies produce the same scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook.llm.arrays import (
    HASH_BASE,
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    mix64,
    segment_sums,
)
from lotbook.llm.batches import (
    BATCH_BYTES,
    Columns,
    with_batch_columns,
    map_batches,
    slice_by_size,
    valid_utf8_text,
)
from lotbook.llm.bloom import (
    LogFrequencyFilter,
    build_shard,
    expected_counts,
    get_shard_ids,
)
from lotbook.llm.rows import unique_column_name, with_row_ids
from lotbook.llm.unigram_model import tokenize_lowercase
from lotbook.operators.keyed import spread
from lotbook.sources.scratch import materialize

MAX_BROADCAST_BYTES = 2**27
TEXT_BYTES_PER_SHARD = 2**21

_EOS_HASH = HASH_BASE
_FIELDS = "n_tokens long, score double"


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: its materialized ``shards`` (shard, blocks, n_blocks) and training corpus totals."""

    order: int
    shards: DataFrame
    n_shards: int
    n_bytes: int
    n_tokens: int
    n_distinct_tokens: int


@dataclass(frozen=True)
class _Ngrams:
    """``keys[n - 1, i]`` is the n-gram ending at token ``i``; ``whole`` marks n-grams contained in a single text.

    The preceding text's EOS token doubles as the start token. Unigram keys are odd; all others are even.
    """

    keys: np.ndarray
    whole: np.ndarray
    offsets: np.ndarray


def _extract_ngrams(texts: pa.Array, order: int) -> _Ngrams:
    words = tokenize_lowercase(texts)
    tokens = np.insert(words.hashes(), words.offsets[1:], _EOS_HASH)
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = [tokens | np.uint64(1)]
    while len(keys) < order:
        keys.append(mix64(np.roll(keys[-1], 1) * HASH_BASE + tokens) & ~np.uint64(1))
    position = np.arange(len(tokens)) - offsets[offsets_to_segment_ids(offsets)]
    return _Ngrams(np.array(keys), position + 1 >= np.arange(order)[:, None], offsets)


def _count_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-gram keys in ``texts`` and their counts."""
    ngram_chunks = (
        _extract_ngrams(texts[chunk], order) for chunk in slice_by_size(texts)
    )
    return np.unique(
        np.concatenate([ngrams.keys[ngrams.whole] for ngrams in ngram_chunks]),
        return_counts=True,
    )


def _count_ngrams_by_shard(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Count each batch's n-grams and pack the counts into one row per shard."""
    for batch in batches:
        keys, counts = _count_ngram_keys(batch["text"], order)
        shard_ids = get_shard_ids(keys, n_shards)
        offsets = run_offsets(shard_ids)
        yield {
            "shard": shard_ids[offsets[:-1]],
            "fingerprints": to_binary_array(keys.astype(np.uint32), offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }


def _build_shard_table(parts: pa.Table) -> pa.Table:
    all_fingerprints, partial_counts = (
        from_binary_array(parts[name].combine_chunks(), np.uint32)[0]
        for name in ("fingerprints", "counts")
    )
    fingerprints, inverse = np.unique(all_fingerprints, return_inverse=True)
    counts = np.bincount(inverse, weights=partial_counts)
    blocks = build_shard(fingerprints, counts)
    token_counts = counts[fingerprints & 1 == 1]
    shard = {
        "shard": parts["shard"][0].as_py(),
        "blocks": blocks.tobytes(),
        "n_blocks": len(blocks),
    }
    return pa.Table.from_pylist(
        [shard | {"n_tokens": int(token_counts.sum()), "n_distinct": len(token_counts)}]
    )


def fit_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in all texts, with a single shuffle of per-batch counts.

    Null texts are treated as empty, and duplicate rows are each counted. Empty input produces an empty model.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = text_bytes * order // TEXT_BYTES_PER_SHARD + 1
    count_ngrams = partial(_count_ngrams_by_shard, order, n_shards)
    partial_counts = map_batches(
        docs.select(valid_utf8_text()),
        "shard long, fingerprints binary, counts binary",
        count_ngrams,
    )
    shard_schema = (
        "shard long, blocks binary, n_blocks long, n_tokens long, n_distinct long"
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(_build_shard_table, shard_schema)
    )
    n_blocks, n_tokens, n_distinct = (
        shards.groupBy().sum("n_blocks", "n_tokens", "n_distinct").fillna(0).first()
    )
    return NgramModel(
        order, shards, n_shards, 8 * (n_blocks + n_shards), n_tokens, n_distinct
    )


@dataclass(frozen=True)
class _Scorer:
    order: int
    n_tokens: int
    n_distinct_tokens: int
    prior_weight: float

    def __call__(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> Columns:
        ngrams = _extract_ngrams(texts, self.order)
        distinct_keys, inverse = np.unique(
            ngrams.keys[ngrams.whole], return_inverse=True
        )
        estimated_counts = np.zeros(ngrams.keys.shape)
        estimated_counts[ngrams.whole] = expected_counts(lookup_levels(distinct_keys))[
            inverse
        ]

        counts = np.minimum(estimated_counts[0], self.n_tokens)
        probs = (counts + 1) / (self.n_tokens + self.n_distinct_tokens + 1)
        for higher_order_counts, is_valid in zip(
            estimated_counts[1:], ngrams.whole[1:], strict=True
        ):
            context_counts = np.roll(counts, 1) * is_valid
            # An n-gram cannot be more frequent than its prefix or suffix; clamping corrects many filter errors.
            counts = np.minimum(higher_order_counts, np.minimum(context_counts, counts))
            probs = (counts + self.prior_weight * probs) / (
                context_counts + self.prior_weight
            )
        return {
            "n_tokens": np.diff(ngrams.offsets),
            "score": segment_sums(np.log10(probs), ngrams.offsets),
        }


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    prior_weight: float = 1000.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_tokens`` and ``score``, the log10 probability of the whole text.

    Unigrams use add-one smoothing. Each higher order is interpolated with the next lower order, which is
    weighted as ``prior_weight`` observations. A null or empty text is a single EOS token; an empty model
    scores every text 0. All rows are preserved, including duplicates, and existing columns with the output
    names are overwritten.
    """
    scorer = _Scorer(model.order, model.n_tokens, model.n_distinct_tokens, prior_weight)
    if model.n_bytes > max_broadcast_bytes:
        return _score_with_shuffle(docs, model, scorer, max_broadcast_bytes)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(_collect_filter(model))
    return with_batch_columns(
        docs,
        _FIELDS,
        lambda texts: scorer(texts, LogFrequencyFilter(*broadcast_filter.value).levels),
    )


def _collect_filter(model: NgramModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect the filter's blocks and shard offsets to the driver, one partition at a time."""
    shard_sizes = dict(model.shards.select("shard", "n_blocks").collect())
    offsets = lengths_to_offsets(
        np.array([shard_sizes.get(shard, 0) for shard in range(model.n_shards)])
    )
    blocks = np.empty(offsets[-1], np.uint64)
    for shard, shard_blocks in model.shards.select("shard", "blocks").toLocalIterator():
        blocks[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            shard_blocks, np.uint64
        )
    return blocks, offsets


@dataclass(frozen=True)
class _PartitionedFilter:
    """A filter partitioned into sections of ``width`` shards, each small enough for one task."""

    order: int
    n_shards: int
    width: int

    def ask(self, texts: pa.Array) -> pa.Array:
        """Build a batch's lookup requests and record each text's index in the batch as ``place``.

        The first row holds all requests: the batch's distinct keys, packed by section. Each key is encoded as
        its fingerprint and its shard ID within the section. Shard IDs are sorted, so they compress well.
        """
        keys, _ = _count_ngram_keys(texts, self.order)
        sections, shard_ids = np.divmod(get_shard_ids(keys, self.n_shards), self.width)
        offsets = run_offsets(sections)
        key_fields = [
            to_binary_array(values.astype(np.uint32), offsets)
            for values in (shard_ids, keys)
        ]
        packed = pa.StructArray.from_arrays(
            [sections[offsets[:-1]], *key_fields], ["section", "shards", "fingerprints"]
        )
        requests = to_list_array(packed, np.array([0, *[len(packed)] * len(texts)]))
        return pa.StructArray.from_arrays(
            [np.arange(len(texts)), requests], ["place", "questions"]
        )

    def _filter(self, section: int, blocks: dict[int, bytes]) -> LogFrequencyFilter:
        first_shard = section * self.width
        section_blocks = [
            blocks.pop(shard, b"")
            for shard in range(first_shard, first_shard + self.width)
        ]
        return LogFrequencyFilter(
            *from_binary_array(pa.array(section_blocks, pa.large_binary()), np.uint64)
        )

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Stream lookup requests against their filter sections. A section's shard rows must precede its requests."""

        def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
            for rows in batches:
                sections = rows["section"].to_numpy()
                is_shard = np.asarray(rows["shard"].is_valid())
                for start, end in pairwise(run_offsets(sections, is_shard).tolist()):
                    yield int(sections[start]), rows[start:end]

        for section, section_runs in groupby(iter_runs(), itemgetter(0)):
            blocks, section_filter = {}, None
            for _, rows in section_runs:
                if not rows["shard"].null_count:
                    blocks.update(
                        zip(
                            rows["shard"].to_pylist(),
                            rows["blocks"].to_pylist(),
                            strict=True,
                        )
                    )
                    continue
                section_filter = section_filter or self._filter(section, blocks)
                shard_ids, offsets = from_binary_array(rows["shards"], np.uint32)
                fingerprints, _ = from_binary_array(rows["fingerprints"], np.uint32)
                levels = to_binary_array(
                    section_filter.levels_in(shard_ids, fingerprints), offsets
                )
                yield {
                    "batch": rows["batch"],
                    "section": rows["section"],
                    "levels": levels,
                }


def _score_with_shuffle(
    docs: DataFrame, model: NgramModel, scorer: _Scorer, section_bytes: int
) -> DataFrame:
    """Score texts by shuffling each batch's distinct keys to the filter sections, which return one byte per key.

    Full input rows are cogrouped with the responses, so the texts are shuffled only once.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards_per_section = min(
        model.n_shards * section_bytes // model.n_bytes,
        model.n_shards // (4 * n_partitions),
    )
    partitioned_filter = _PartitionedFilter(
        model.order, model.n_shards, max(shards_per_section, 1)
    )

    row_id_col, lookup_col = (
        unique_column_name(docs, name) for name in ("_row", "_asked")
    )
    request_type = "struct<section: long, shards: binary, fingerprints: binary>"
    fields = f"{lookup_col} struct<place: long, questions: array<{request_type}>>"
    rows = with_row_ids(
        with_batch_columns(
            docs,
            fields,
            lambda texts: {lookup_col: partitioned_filter.ask(texts)},
            limit=BATCH_BYTES,
        ),
        row_id_col,
    )
    batch_id = (F.col(row_id_col) - F.col(lookup_col)["place"]).alias("batch")
    shards = model.shards.selectExpr(
        f"shard DIV {partitioned_filter.width} AS section", "shard", "blocks"
    )
    shards_and_requests = shards.unionByName(
        rows.select(batch_id, F.inline(f"{lookup_col}.questions")),
        allowMissingColumns=True,
    )
    sorted_rows = spread(shards_and_requests, ["section"]).sortWithinPartitions(
        "section", "batch"
    )
    responses = map_batches(
        sorted_rows,
        "batch long, section long, levels binary",
        partitioned_filter.answer,
    )

    batches = spread(
        rows.select(
            batch_id, F.struct("*").dropFields(row_id_col, lookup_col).alias("row")
        ),
        ["batch"],
    )
    batches = batches.withColumn("text", F.col("row.text")).withColumn(
        "text", valid_utf8_text()
    )
    scored_schema = StructType.fromDDL(_FIELDS).add(
        "row", batches.schema["row"].dataType
    )
    arrow_schema = to_arrow_schema(scored_schema)

    def score_batch(batch_rows: pa.Table, batch_responses: pa.Table) -> pa.Table:
        texts = batch_rows["text"].combine_chunks()
        keys, _ = _count_ngram_keys(texts, scorer.order)
        levels, _ = from_binary_array(
            batch_responses.sort_by("section")["levels"].combine_chunks(), np.int8
        )
        chunk_scores = [
            scorer(
                texts[chunk],
                lambda query_keys: levels[np.searchsorted(keys, query_keys)],
            )
            for chunk in slice_by_size(texts)
        ]
        return (
            pa.concat_tables(map(pa.table, chunk_scores))
            .append_column("row", batch_rows["row"])
            .cast(arrow_schema)
        )

    scored = (
        batches.groupBy("batch")
        .cogroup(responses.groupBy("batch"))
        .applyInArrow(score_batch, scored_schema)
    )
    row = (
        F.col("row")
        .withField("n_tokens", F.col("n_tokens"))
        .withField("score", F.col("score"))
    )
    return scored.select(row.alias("row")).select("row.*")
