"""Tests for the log-frequency Bloom filter and the unigram and n-gram models, using exact counts as the reference."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from lotbook.llm import jobs, ngram_model
from lotbook.llm.bloom import LogFrequencyFilter, build_shard
from lotbook.llm.ngram_model import fit_ngram_model, score_texts
from lotbook.llm.unigram_model import count_tokens, score_unigrams
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_documents_df,
    generate_text,
    stored,
    split_words,
)

END_TOKEN = b"\n"
TRAINING_DOCS = [
    Doc(doc_id, f"The É {generate_text(doc_id % 20, 80)}") for doc_id in range(50)
]
DOCS = [*TRAINING_DOCS, Doc(50, "THE é the É"), *EDGE_CASE_DOCS]


def tokenize(text: str | None) -> list[bytes]:
    return [*(word.encode().lower() for word in split_words(text)), END_TOKEN]


def expected_unigram_scores(docs: list[Doc], training_docs: list[Doc]) -> list[tuple]:
    counts = Counter(token for doc in training_docs for token in tokenize(doc.text))
    total, expected = counts.total(), []
    for doc in docs:
        token_counts = [counts[token] for token in tokenize(doc.text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append((doc.doc_id, sum(map(bool, token_counts)), total, score))
    return expected


def expected_ngram_scores(
    docs: list[Doc], training_docs: list[Doc], order: int, prior_weight: float
) -> list[float]:
    """Compute reference scores from exact n-gram counts, quantised the same way as in the Bloom filter."""
    exact_counts = Counter()
    for doc in training_docs:
        tokens = (END_TOKEN, *tokenize(doc.text))
        for end in range(2, len(tokens) + 1):
            exact_counts.update(
                tokens[start:end] for start in range(max(end - order, 0), end)
            )
    counts = Counter(
        {
            ngram: 0.75 * 2 ** count.bit_length() - 0.5
            for ngram, count in exact_counts.items()
        }
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in exact_counts.items() if len(ngram) == 1) + 1
    )

    def estimate_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        return (counts[ngram] + prior_weight * estimate_probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior_weight
        )

    sequences = [(END_TOKEN, *tokenize(doc.text)) for doc in docs]
    return [
        sum(
            math.log10(estimate_probability(seq[:end][-order:]))
            for end in range(2, len(seq) + 1)
        )
        for seq in sequences
    ]


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=200_000, dtype=np.uint64)
    counts = rng.zipf(1.5, 100_000) % 2**40 + 1
    blocks = build_shard(keys[:100_000].astype(np.uint32), counts)
    expected_levels = [int(count).bit_length() for count in counts] + [0] * 100_000
    errors = (
        LogFrequencyFilter(blocks, np.array([0, len(blocks)])).levels(keys)
        - expected_levels
    )
    assert (
        errors.min() == 0
        and np.mean(errors > 0) < 0.015
        and np.mean(errors > 1) < 0.0005
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_ngram_scores_match_reference_within_false_positive_tolerance(spark, order):
    docs = [
        *TRAINING_DOCS,
        *(Doc(100 + seed, generate_text(100 + seed, 80)) for seed in range(20)),
    ]
    model = fit_ngram_model(create_documents_df(spark, TRAINING_DOCS), order)
    scores = np.array(
        [
            row.score
            for row in sorted(
                score_texts(create_documents_df(spark, docs), model, 10).collect()
            )
        ]
    )
    assert scores == pytest.approx(
        expected_ngram_scores(docs, TRAINING_DOCS, order, 10), rel=0.04
    )
    assert order == 1 or scores[:50].min() > scores[50:].max()


def test_scores_are_unchanged_when_filter_exceeds_broadcast_limit(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr(ngram_model, "TEXT_BYTES_PER_SHARD", 5000)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    docs_df = create_documents_df(spark, DOCS)
    model = fit_ngram_model(docs_df.filter("doc_id % 2 = 0"), order=3)
    broadcast_df = score_texts(docs_df, model)
    for limit in (0, model.n_bytes // 50):
        shuffled_df = score_texts(docs_df, model, max_broadcast_bytes=limit)
        assert broadcast_df.dtypes == shuffled_df.dtypes
        assert_rows(shuffled_df, broadcast_df)
    assert (
        score_texts(
            create_documents_df(spark, []), model, max_broadcast_bytes=0
        ).collect()
        == []
    )


def test_scoring_without_broadcast_preserves_columns_of_any_type(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kathmandu")
    docs_df = create_documents_df(spark, TRAINING_DOCS[:5]).selectExpr(
        "doc_id",
        "concat(text, CAST(X'FF' AS string)) AS text",
        "timestamp_seconds(doc_id) AS `fetched.at`",
        "map(doc_id, array(1.50, NULL)) AS prices",
        "named_struct('day', DATE '2020-02-29', 'seen', timestamp_seconds(doc_id)) AS batch",
    )
    model = fit_ngram_model(docs_df)
    broadcast_df = score_texts(docs_df, model)
    shuffled_df = score_texts(docs_df, model, max_broadcast_bytes=0)
    assert broadcast_df.dtypes == shuffled_df.dtypes
    assert_rows(
        shuffled_df.selectExpr("*", "hex(text)"),
        broadcast_df.selectExpr("*", "hex(text)"),
    )


def test_unigram_scores_are_independent_of_broadcast_limit(spark):
    counts = count_tokens(create_documents_df(spark, DOCS[::2]))
    for broadcast_limit in (0, 40):
        scored_df = score_unigrams(
            create_documents_df(spark, DOCS), counts, broadcast_limit
        )
        assert_rows(
            scored_df.select("doc_id", "n_known", "train_tokens", "base_score"),
            expected_unigram_scores(DOCS, DOCS[::2]),
        )


def test_job_excludes_held_out_split_from_training(spark, tmp_path):
    def is_held_out(doc: Doc) -> bool:
        return doc.doc_id is not None and crc32(b"%d" % doc.doc_id) % 7 == 2

    rows = jobs.language_model_scores(spark, stored(spark, tmp_path, DOCS)).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(doc.doc_id, is_held_out(doc), len(tokenize(doc.text))) for doc in DOCS],
    )
    expected = expected_unigram_scores(
        DOCS, [doc for doc in DOCS if not is_held_out(doc)]
    )
    assert_rows([(row.doc_id, *row[3:6]) for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_models_trained_on_empty_corpus_return_zero_scores(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "two words")])
    empty_df = create_documents_df(spark, [])
    scored_df = score_unigrams(
        score_texts(docs_df, fit_ngram_model(empty_df)), count_tokens(empty_df)
    )
    assert_rows(
        scored_df.select("n_tokens", "score", "n_known", "train_tokens", "base_score"),
        [(3, 0.0, 0, 0, 0.0)],
    )
    assert (
        jobs.language_model_scores(spark, stored(spark, tmp_path, [])).collect() == []
    )
