"""Byte-level BPE tokenizer, vectorized over batches of texts.

Each task pre-tokenizes a batch of texts into pieces and concatenates the distinct pieces into one linked
list of bytes. An inverted index maps each mergeable token pair to its positions. Merges are applied in rank
order, each at all its positions at once, and only the neighbours of those positions are reindexed.
No shuffle is needed, and the token ids match tiktoken's for the same ranks.
"""

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from lotbook.llm.batches import BATCH_BYTES, Columns, with_batch_columns, slice_by_size

# Pre-tokenization regex for the 50k vocabularies. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

_NO_INDEX = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank (also their id), and every token pair that concatenates to another token.

    ``pairs`` holds sorted keys of the form ``left * len(tokens) + right``; ``merged`` holds each pair's merged id.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    pattern: str

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``_NO_INDEX`` if the pair cannot be merged."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], _NO_INDEX)


def build_vocabulary(
    tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary from tokens in merge order. All 256 single-byte tokens must be present."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = sorted(
        (ranks[token[:split_at]] * len(tokens) + ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    )
    # Append a sentinel larger than any real pair key so that binary search results stay in bounds.
    pairs, merged = np.array([*merges, (len(tokens) ** 2, _NO_INDEX)]).T.copy()
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(
        pa.array(tokens, pa.large_binary()),
        byte_ids,
        pairs,
        merged.astype(np.int32),
        pattern,
    )


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a local file of ``<token in base64> <rank>`` lines. Defaults to ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    ranks_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    entries = (line.split() for line in ranks_path.read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
    if set(tokens) != set(range(len(tokens))):
        raise ValueError(f"the ranks in {ranks_path} do not run from 0 without gaps")
    return build_vocabulary([tokens[rank] for rank in range(len(tokens))], pattern)


class _MergeState:
    """Pieces as doubly linked token lists, one position per byte, with an inverted index of mergeable pairs.

    Each token is stored at the position of its first byte. ``pending`` holds the rank of each token's merge
    with its right neighbour; index entries that no longer match it are stale and are skipped.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self.vocabulary = vocabulary
        self.tokens = vocabulary.byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[offsets[:-1]] = self.after[offsets[1:] - 1] = _NO_INDEX
        self.pending = np.full(len(data), _NO_INDEX, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        for chunk in np.array_split(positions, len(data) // 2**18 + 1):
            self._index_pairs(chunk)

    def _index_pairs(self, positions: np.ndarray) -> None:
        self.pending[positions] = _NO_INDEX
        positions = positions[self.after[positions] != _NO_INDEX]
        ranks = self.vocabulary.merge_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.pending[positions] = ranks
        rank_order = np.argsort(ranks)[np.count_nonzero(ranks == _NO_INDEX) :]
        positions = positions[rank_order]
        ranks = ranks[rank_order]
        offsets = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist()), strict=True
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks, rank)
            self.index[rank].append(positions[start:end])

    def _merge(self, rank: int, left: np.ndarray) -> None:
        overlaps = self.after[left[:-1]] == left[1:]
        if overlaps.any():
            # When pairs overlap, as in "aaaaa", merge every other pair starting from the left.
            indices = np.arange(len(left))
            run_starts = np.maximum.accumulate(
                np.where(np.concatenate([[False], overlaps]), 0, indices)
            )
            left = left[(indices - run_starts) % 2 == 0]
        right = self.after[left]
        next_pos = self.after[right]
        self.tokens[left], self.after[left] = rank, next_pos
        self.tokens[right] = self.pending[right] = _NO_INDEX
        self.before[next_pos[next_pos != _NO_INDEX]] = left[next_pos != _NO_INDEX]
        prev_pos = self.before[left]
        prev_pos = prev_pos[prev_pos != _NO_INDEX]
        self._index_pairs(
            np.concatenate([left, prev_pos[self.tokens[prev_pos] != rank]])
        )

    def run(self) -> np.ndarray:
        """Apply all merges and return the token id at each position, or ``_NO_INDEX`` where no token starts."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.pending[positions] == rank]
            if len(positions):
                self._merge(rank, np.sort(positions))
            if self.ranks and self.ranks[0] < rank:
                raise ValueError(
                    f"the ranks are no merge order: token {self.ranks[0]} is made of token {rank}"
                )
        return self.tokens


def _encode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> pa.Array:
    """Encode each piece as a list of token ids. An exact vocabulary match takes precedence over the merge result."""
    data, offsets = from_binary_array(pieces)
    tokens = _MergeState(vocabulary, data, offsets).run()
    merged_ids = to_list_array(
        tokens[tokens != _NO_INDEX],
        lengths_to_offsets(segment_sums(tokens != _NO_INDEX, offsets)),
    )
    exact_match_ids = pc.index_in(pieces, vocabulary.tokens)
    return pc.if_else(
        exact_match_ids.is_valid(),
        to_list_array(exact_match_ids, np.arange(len(pieces) + 1)),
        merged_ids,
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> Columns:
    pretokenize = regex.compile(vocabulary.pattern).findall
    piece_to_index = defaultdict(count().__next__)
    indices_per_text = [
        np.fromiter(
            map(piece_to_index.__getitem__, pretokenize(text.as_py() or "")), np.int32
        )
        for text in texts
    ]
    pieces = pa.array(list(piece_to_index), pa.large_string()).cast(pa.large_binary())
    ids = _encode_pieces(vocabulary, pieces).take(np.concatenate(indices_per_text))
    offsets = ids.offsets.to_numpy()[
        lengths_to_offsets(np.array([len(indices) for indices in indices_per_text]))
    ]
    return {"ids": to_list_array(ids.values, offsets), "n_tokens": np.diff(offsets)}


def _decode(tokens: pa.Array, ids: pa.Array) -> Columns:
    data, offsets = from_binary_array(tokens.take(ids.flatten()).fill_null(b""))
    return {
        "decoded": to_binary_array(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
    }


def _round_trip(vocabulary: Vocabulary, packed: bool, texts: pa.Array) -> Columns:
    encoded = _encode(vocabulary, texts)
    ids = encoded["ids"]
    decoded = pa.concat_arrays(
        [
            _decode(vocabulary.tokens, ids[row_slice])["decoded"]
            for row_slice in slice_by_size(ids)
        ]
    )
    if packed:
        ids = to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )
    return encoded | {"ids": ids, "decoded": decoded}


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text without truncation or special tokens, adding ``ids`` and the token count ``n_tokens``.

    Null or empty texts have no tokens. Merges of equal rank are applied left to right. All rows are kept,
    including duplicates, and existing columns with the same names are replaced.
    """
    # The merge loop has a fixed cost per rank, so amortize it over a whole batch.
    return with_batch_columns(
        docs,
        "ids array<int>, n_tokens long",
        partial(_encode, vocabulary),
        limit=BATCH_BYTES,
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing ``decoded``. A partial sequence may not be valid UTF-8.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    return with_batch_columns(
        df, "decoded binary", partial(_decode, vocabulary.tokens), F.col("ids")
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF, using one Python worker per task instead of two.

    If ``packed`` is true, ``ids`` is a binary column of little-endian 32-bit integers, the layout that
    training data loaders memory-map.
    """
    schema_ddl = (
        f"ids {'binary' if packed else 'array<int>'}, n_tokens long, decoded binary"
    )
    return with_batch_columns(
        docs, schema_ddl, partial(_round_trip, vocabulary, packed), limit=BATCH_BYTES
    )
