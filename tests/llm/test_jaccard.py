"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lotbook.llm import jobs
from lotbook.llm.components import connected_components
from lotbook.llm.jaccard import jaccard_join
from lotbook.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
    filter_candidate_pairs,
)
from lotbook.llm.rows import MAX_BROADCAST_ROWS_CONF, filter_kept_documents
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_documents_df,
    generate_text,
    split_words,
)


def get_shingles(text: str | None) -> frozenset:
    words = [word.lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def min_non_null(ids: list[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def brute_force_similar_pairs(
    shingle_sets: list[frozenset],
) -> dict[tuple[int, int], float]:
    similarities = {}
    for left, right in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if 5 * intersection_size >= 4 * union_size:
            similarities[left, right] = intersection_size / union_size
    return similarities


def expected_clusters(docs: list[Doc]) -> list[tuple]:
    clusters = [{i} for i in range(len(docs))]
    degrees = [0] * len(docs)
    for left, right in brute_force_similar_pairs(
        [get_shingles(doc.text) for doc in docs]
    ):
        degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
        merged = clusters[left] | clusters[right]
        for i in merged:
            clusters[i] = merged
    return [
        (
            doc.doc_id,
            min_non_null([docs[i].doc_id for i in cluster]),
            degree,
            len(cluster),
        )
        for doc, cluster, degree in zip(docs, clusters, degrees, strict=True)
    ]


def make_near_duplicates() -> list[Doc]:
    """Build a large group near the threshold, a chain with disjoint ends, and pairs at and just below the threshold."""
    rng, texts = Random(0), []
    for _ in range(150):
        words = generate_text(0, 120).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(120)] = f"typo{rng.randrange(3)}"
        texts.append(" ".join(words))
    texts += [
        " ".join(generate_text(1, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [
        generate_text(2, 104),
        generate_text(2, 84),
        generate_text(3, 104),
        generate_text(3, 83),
        generate_text(3, 104).upper().replace(" ", "\n "),
    ]
    return [Doc(*doc) for doc in enumerate(rng.sample(texts, len(texts)))]


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        text
        for seed in range(300)
        for text in (generate_text(seed, 204), generate_text(seed, 164))
    ]
    signatures = compute_signatures(compute_shingle_sets(pa.array(texts), 5), 160)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.15)


@pytest.mark.parametrize(("jaccard", "least", "most"), [(0.8, 1, 1), (0.5, 0, 0.002)])
def test_pruning_keeps_threshold_pairs_once_and_drops_dissimilar_pairs(
    jaccard, least, most
):
    n_pairs, config = 2000, SimilarityConfig()
    signatures = np.vstack(
        [np.zeros(160), np.random.default_rng(0).random((n_pairs, 160)) > jaccard]
    )
    right, band = (
        grid.ravel()
        for grid in np.meshgrid(np.arange(1, n_pairs + 1), np.arange(config.bands))
    )
    candidates = right[
        filter_candidate_pairs(config, signatures, np.zeros_like(right), right, band)
    ]
    assert least <= len(set(candidates)) / n_pairs <= most and len(
        set(candidates)
    ) == len(candidates)


@pytest.mark.parametrize("cut_up", [False, True])
def test_clusters_and_similar_pairs_match_brute_force(spark, set_conf, cut_up):
    if cut_up:
        set_conf(MAX_BROADCAST_ROWS_CONF, 0)
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
        set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    docs = [
        *make_near_duplicates(),
        *EDGE_CASE_DOCS,
        Doc(None, generate_text(9008, 58)),
    ]
    docs_df = create_documents_df(spark, docs)
    join_result = jaccard_join(docs_df, block_sets=16 if cut_up else 1000)
    clusters_df = join_result.classes()
    expected = expected_clusters(docs)
    assert_rows(
        clusters_df.select("doc_id", "class_id", "n_links", "class_size"), expected
    )

    ids_by_shingles = {}
    for doc in docs:
        ids_by_shingles.setdefault(get_shingles(doc.text), []).append(doc.doc_id)
    canonical_ids = [min_non_null(doc_ids) for doc_ids in ids_by_shingles.values()]
    pairs = [
        ([canonical_ids[i] for i in pair], jaccard)
        for pair, jaccard in brute_force_similar_pairs(list(ids_by_shingles)).items()
    ]
    ordered_pairs = [
        (*sorted(pair, key=lambda doc_id: (doc_id is None, doc_id)), jaccard)
        for pair, jaccard in pairs
    ]
    assert_rows(join_result.links(), ordered_pairs)

    deduplicated_rows = filter_kept_documents(docs_df, clusters_df).collect()
    assert len(deduplicated_rows) == round(sum(1 / size for *_, size in expected))
    assert {row.doc_id for row in deduplicated_rows} == {
        class_id for _, class_id, *_ in expected
    }


def test_job_finds_near_duplicates_in_sample_data(spark, sample_dir):
    docs = jobs.read_documents(spark, sample_dir).collect()
    rows = jobs.near_duplicates(spark, sample_dir).collect()
    assert_rows([row[:4] for row in rows], expected_clusters(docs))
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


@pytest.mark.parametrize("docs", [[], [Doc(1, "alone"), Doc(2, generate_text(2, 30))]])
def test_handles_input_without_similar_pairs(spark, docs):
    join_result = jaccard_join(create_documents_df(spark, docs))
    assert_rows(
        join_result.classes().select("doc_id", "class_id", "n_links", "class_size"),
        expected_clusters(docs),
    )
    assert join_result.links().collect() == []


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    edges_df = spark.range(1, 600).selectExpr(
        "id AS one", "IF(id < 300, id - 1, 599) AS other"
    )
    components = (
        connected_components(edges_df)
        .toPandas()
        .groupby("component")
        .node.agg(["min", "max", "count"])
    )
    assert sorted(components.to_numpy().tolist()) == [[0, 299, 300], [300, 599, 300]]
