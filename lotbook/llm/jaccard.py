"""Similarity self-join of texts on the Jaccard similarity of their word shingles.

1. Texts are deduplicated by shingle set, so duplicates add no further cost.
2. Sets whose MinHash signatures match in a band share an LSH bucket. To limit skew, large buckets are split
   into blocks. Each pair of blocks forms a tile, so a unit of work covers at most two blocks of a bucket.
3. Within each tile, Bayesian pruning drops candidate pairs using only their signatures. Each set's remaining
   candidates are stored as a bitmap over the tile.
4. Only sets still in a candidate pair are joined back to their text for exact verification.
5. Each tile emits every set's link count and local cluster root. The final clusters are the connected
   components over those roots, so no step materializes or shuffles a list of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lotbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    segment_sums,
)
from lotbook.llm.batches import (
    Columns,
    with_batch_columns,
    map_batches,
    slice_by_size,
    valid_utf8_text,
    rebatch_by_group,
)
from lotbook.llm.components import connected_components
from lotbook.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
    filter_candidate_pairs,
)
from lotbook.llm.rows import (
    broadcast_if_small,
    doc_key,
    filter_kept_documents,
    with_row_ids,
)
from lotbook.operators.keyed import lookup_join, spread
from lotbook.sources.scratch import materialize

# Approximate block size limits, in sets and in shingles. Whichever is reached first applies.
BLOCK_SETS = 256
_BLOCK_SHINGLES = 2**19

_PAIR_BATCH_SIZE = 2**17
_TILE_KEY = ["band", "bucket", "low_block", "high_block"]


@dataclass(frozen=True)
class JaccardJoin:
    """The result of a similarity join: three materialized tables, plus ``pairs``, which is re-verified on each read.

    Attributes:
        members: one row per input row, with its ``row_id``, ``doc_key`` and shingle set ``digest``.
        sets: one row per ``digest``, with its row count (``copies``) and ``first`` row, whose row id is the ``set_id``.
        verified: one row per linked set and tile, with the number of documents it links to (``n_linked``)
            and its cluster ``root``, both local to that tile.
        pairs: one row per linked pair of sets, with ``set_id``, ``partner`` and ``jaccard``.
    """

    members: DataFrame
    sets: DataFrame
    verified: DataFrame
    pairs: DataFrame

    def links(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``jaccard`` per linked pair of distinct sets, using their first documents."""
        doc_ids = self.sets.select("set_id", "first.doc_key.doc_id")
        doc_pairs = lookup_join(
            lookup_join(self.pairs, doc_ids, ["set_id"]),
            doc_ids.toDF("partner", "other_id"),
            ["partner"],
        )
        sorted_ids = F.array_sort(F.array("doc_id", "other_id"))
        return doc_pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )

    def classes(self) -> DataFrame:
        """Return the cluster assignment of each input row, with its ``doc_id`` and ``doc_key``.

        A cluster (class) is a connected component of linked rows. ``class_id`` is its smallest ``doc_id``,
        ``class_size`` is its row count, and ``kept`` is true for exactly one row, which has that id.
        ``n_links`` counts the other rows linked to this one, including duplicates, and ``copy_of`` is the
        document that represents it in ``links``.
        """
        components = connected_components(
            self.verified.select("set_id", "root").toDF("one", "other")
        )
        degrees = self.verified.groupBy("set_id").agg(
            F.sum("n_linked").alias("n_linked")
        )
        linked_sets = materialize(
            degrees.join(components.toDF("set_id", "component"), "set_id")
        )
        max_rows = linked_sets.count()
        sets = self.sets.join(
            broadcast_if_small(linked_sets, max_rows), "set_id", "left"
        )
        clustered_sets = sets.filter(F.col("component").isNotNull())
        clusters = clustered_sets.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("rows")
        )
        sets = sets.withColumn("component", F.coalesce("component", "set_id"))
        assignments = lookup_join(
            sets, broadcast_if_small(clusters, max_rows), ["component"], "left"
        )
        canonical_row = F.coalesce("keeper", "first")
        return lookup_join(self.members, assignments, ["digest"]).select(
            "doc_key.doc_id",
            canonical_row["doc_key"]["doc_id"].alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("n_linked", F.lit(0))).alias("n_links"),
            F.coalesce("rows", "copies").alias("class_size"),
            (F.col("row_id") == canonical_row["row_id"]).alias("kept"),
            F.col("first.doc_key.doc_id").alias("copy_of"),
            "doc_key",
        )


def _compute_signature_columns(
    similarity: SimilarityConfig, texts: pa.Array
) -> Columns:
    sets = compute_shingle_sets(texts, similarity.shingle_words)
    signatures = compute_signatures(sets, similarity.bands * similarity.band_rows)
    return {
        "digest": [xxh3_128_digest(shingles) for shingles in sets],
        "size": [len(shingles) for shingles in sets],
        "signature": to_binary_array(
            signatures.ravel(), np.arange(len(sets) + 1) * signatures.shape[1]
        ),
    }


def _assign_tiles(
    sets: DataFrame, similarity: SimilarityConfig, block_sets: int
) -> DataFrame:
    """Replicate each set's size and signature to every tile where it may be compared with another set."""
    band_bytes = 2 * similarity.band_rows
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    banded = banded.select("set_id", "size", "band", bucket.alias("bucket"))

    bucket_sizes = banded.groupBy("bucket").agg(
        F.count("*").alias("sets"), F.sum("size").alias("shingles")
    )
    n_blocks = F.least(
        "sets",
        F.ceil(
            F.greatest(F.col("sets") / block_sets, F.col("shingles") / _BLOCK_SHINGLES)
        ),
    )
    shared_buckets = materialize(
        bucket_sizes.filter(F.col("sets") > 1).select(
            "bucket", n_blocks.alias("blocks")
        )
    )
    candidates = lookup_join(
        banded, broadcast_if_small(shared_buckets), ["bucket"]
    ).join(sets.select("set_id", "signature"), "set_id")

    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other_block = F.col("other")
    return candidates.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "band",
        "bucket",
        F.least(block, other_block).alias("low_block"),
        F.greatest(block, other_block).alias("high_block"),
        (block < other_block).alias("waits"),
        (block > other_block).alias("visits"),
        "set_id",
        "size",
        "signature",
    )


def _prune_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the sets still in a candidate pair after pruning, each with its position in the tile (``place``).

    Each pair is recorded once: one set's ``partners`` bitmap has the bit set for the other's position.
    """
    for batch, tile_offsets in rebatch_by_group(batches, _TILE_KEY):
        sizes, bands = (batch[name].to_numpy() for name in ("size", "band"))
        in_low_block, in_high_block = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("waits", "visits")
        )
        signatures = from_binary_array(batch["signature"], np.uint16)[0].reshape(
            len(batch), -1
        )
        # A single-block tile pairs each row with all later rows. A two-block tile cross joins its low and high blocks.
        rows = np.arange(len(batch))
        tile_ids = offsets_to_segment_ids(tile_offsets)
        positions = rows - tile_offsets[tile_ids]
        tile_end = tile_offsets[1:][tile_ids]
        n_partners = np.select(
            [in_high_block, in_low_block],
            [0, segment_sums(in_high_block, tile_offsets)[tile_ids]],
            tile_end - rows - 1,
        )

        bitmap_offsets = lengths_to_offsets((np.diff(tile_offsets)[tile_ids] + 7) // 8)
        bitmaps, is_candidate = np.zeros(bitmap_offsets[-1], np.uint8), np.zeros(
            len(batch), bool
        )
        for chunk in slice_by_weight(n_partners, _PAIR_BATCH_SIZE):
            left = np.repeat(rows[chunk], n_partners[chunk])
            right = concat_ranges(
                tile_end[chunk] - n_partners[chunk], n_partners[chunk]
            )
            min_size = np.minimum(sizes[left], sizes[right])
            max_size = np.maximum(sizes[left], sizes[right])
            size_mask = min_size / max_size >= similarity.threshold
            left, right = left[size_mask], right[size_mask]
            retained_pairs = filter_candidate_pairs(
                similarity, signatures, left, right, bands[left]
            )
            left = left[retained_pairs]
            right = right[retained_pairs]
            is_candidate[left] = is_candidate[right] = True
            byte, bit = np.divmod(positions[right], 8)
            np.bitwise_or.at(
                bitmaps, bitmap_offsets[left] + byte, (0x80 >> bit).astype(np.uint8)
            )
        key_columns = {
            name: batch[name].filter(is_candidate) for name in [*_TILE_KEY, "set_id"]
        }
        yield key_columns | {
            "place": positions[is_candidate],
            "partners": to_binary_array(bitmaps, bitmap_offsets).filter(is_candidate),
        }


def _set_bit_indices(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _exact_similarities(
    sets: list[np.ndarray], partners: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each set's exact Jaccard similarity to its ``partners``, given as indices into the tile's ``sets``."""
    sizes = np.array([len(shingles) for shingles in sets])
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(vocabulary), bool)
    for shingles, partner_indices in zip(encoded_sets, partners, strict=True):
        in_current_set[shingles] = True
        partner_shingles = np.concatenate(
            [shingles[:0], *[encoded_sets[i] for i in partner_indices.tolist()]]
        )
        intersection_sizes = segment_sums(
            in_current_set[partner_shingles], lengths_to_offsets(sizes[partner_indices])
        )
        in_current_set[shingles] = False
        yield intersection_sizes / (
            len(shingles) + sizes[partner_indices] - intersection_sizes
        )


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield ``JaccardJoin.verified`` rows with their outgoing ``links``. Tiles must be sorted by ``place``."""
    for batch, tile_offsets in rebatch_by_group(batches, _TILE_KEY):
        texts, set_ids, row_counts = (
            batch["text"],
            batch["set_id"].to_numpy(),
            batch["copies"].to_numpy(),
        )
        sets = [
            shingles
            for chunk in slice_by_size(texts)
            for shingles in compute_shingle_sets(texts[chunk], similarity.shingle_words)
        ]
        positions, bitmaps = batch["place"].to_numpy(), batch["partners"].to_pylist()
        roots, n_linked, partners, scores = (
            set_ids.copy(),
            np.zeros(len(batch), np.int64),
            [],
            [],
        )
        for start, end in pairwise(tile_offsets.tolist()):
            candidates = [
                np.searchsorted(positions[start:end], _set_bit_indices(bitmap))
                for bitmap in bitmaps[start:end]
            ]
            for row, jaccard in enumerate(
                _exact_similarities(sets[start:end], candidates), start
            ):
                meets_threshold = jaccard >= similarity.threshold
                linked_rows = start + candidates[row - start][meets_threshold]
                partners.append(set_ids[linked_rows])
                scores.append(jaccard[meets_threshold])
                n_linked[row] += row_counts[linked_rows].sum()
                n_linked[linked_rows] += row_counts[row]
                if (roots[linked_rows] != roots[row]).any():
                    roots_to_merge = np.append(roots[linked_rows], roots[row])
                    roots[start:end][
                        np.isin(roots[start:end], roots_to_merge)
                    ] = roots_to_merge.min()
        links = pa.StructArray.from_arrays(
            [np.concatenate(partners), np.concatenate(scores)], ["partner", "jaccard"]
        )
        link_offsets = lengths_to_offsets(
            np.array([len(partner_ids) for partner_ids in partners])
        )
        yield {
            "set_id": set_ids,
            "root": roots,
            "n_linked": n_linked,
            "links": to_list_array(links, link_offsets),
        }


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_sets: int = BLOCK_SETS,
) -> JaccardJoin:
    """Link rows whose full texts are near duplicates. Scans the input twice, reading only ``doc_id`` and ``text``.

    Matching ignores case and whitespace. Texts with no words, including nulls, are duplicates of each other,
    as are repeated rows. A null ``doc_id`` sorts last, and ties between different texts with the same id are
    broken by hash. Empty input returns empty results. ``block_sets`` only affects how the work is
    partitioned.
    """
    similarity = similarity or SimilarityConfig()
    keyed_docs = docs.select(doc_key(), "text")
    with_signatures = with_batch_columns(
        keyed_docs,
        "digest binary, size int, signature binary",
        partial(_compute_signature_columns, similarity),
    )
    members = with_row_ids(with_signatures.drop("text"))
    sets = members.groupBy("digest").agg(
        F.min(
            F.struct(F.isnull("doc_key.doc_id").alias("unnamed"), "doc_key", "row_id")
        ).alias("first"),
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("signature").alias("signature"),
    )
    sets = materialize(sets.withColumn("set_id", F.col("first.row_id")))

    tiles = spread(
        _assign_tiles(sets, similarity, block_sets), _TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, "visits")
    schema = "band int, bucket long, low_block long, high_block long, set_id long, place long, partners binary"
    candidates = materialize(
        map_batches(tiles, schema, partial(_prune_candidates, similarity))
    )

    sets_to_verify = materialize(
        sets.join(candidates, "set_id", "left_semi").select(
            "set_id", "copies", "first.doc_key"
        )
    )
    texts = lookup_join(
        keyed_docs, broadcast_if_small(sets_to_verify), ["doc_key"]
    ).select("set_id", "copies", valid_utf8_text())
    tiles = spread(
        lookup_join(candidates, texts.dropDuplicates(["set_id"]), ["set_id"]), _TILE_KEY
    )
    schema = "set_id long, root long, n_linked long, links array<struct<partner: long, jaccard: double>>"
    verified = map_batches(
        tiles.sortWithinPartitions(*_TILE_KEY, "place"),
        schema,
        partial(_verify_candidates, similarity),
    )
    return JaccardJoin(
        members.select("row_id", "doc_key", "digest"),
        sets.select("digest", "set_id", "first", "copies"),
        materialize(verified.filter(F.col("n_linked") > 0).drop("links")),
        verified.select("set_id", F.inline("links")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` from each ``jaccard_join`` cluster, unchanged."""
    return filter_kept_documents(docs, jaccard_join(docs, similarity).classes())
