"""Tests for language identification: error-correcting output codes, decoding and held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotbook.llm import jobs
from lotbook.llm.language import (
    LanguageIdModel,
    compute_language_scores,
    design_codewords,
    drop_ambiguous_languages,
    fit_language_id_model,
    identify_languages,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    Doc,
    create_documents_df,
    generate_text,
    stored,
)

LABELLED_DOCS = [
    Doc(4 * seed + i, generate_text(seed, 40, lang), lang)
    for seed in range(30)
    for i, lang in enumerate(SYLLABLES)
]


@pytest.fixture(scope="module")
def code(spark):
    return fit_language_id_model(
        create_documents_df(
            spark, [*LABELLED_DOCS, *EDGE_CASE_DOCS, Doc(1, "404", "no letters")]
        )
    )


@pytest.mark.parametrize("count", [4, 5, 6, 40])
def test_decoding_corrects_bit_errors(count):
    codewords = design_codewords(count)
    distances = (codewords[:, None] != codewords).sum(axis=2)[np.triu_indices(count, 1)]
    correctable_bits = (distances.min() - 1) // 2
    assert correctable_bits >= 1

    margins = codewords.astype(float)
    margins[:, :correctable_bits] *= -1
    uniform_model = LanguageIdModel(
        list(range(count)), codewords, np.empty(0), np.ones(codewords.shape)
    )
    assert (
        compute_language_scores(uniform_model, margins).argmax(axis=1).tolist()
        == uniform_model.languages
    )


def test_unreliable_bits_are_downweighted():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -1.0]])
    for reliability, expected_index in (([0.9, 0.1], 0), ([0.1, 0.9], 1)):
        weighted_model = LanguageIdModel(
            "ab", codewords, np.empty(0), np.array([reliability] * 2)
        )
        assert (
            compute_language_scores(weighted_model, margins).argmax() == expected_index
        )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = jobs.read_documents(spark, sample_dir).select("doc_id", "lang")
    rows = jobs.language_id(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert np.mean([row.ambiguous for row in rows]) <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    mislabelled = [
        doc._replace(lang="zz") if crc32(b"%d" % doc.doc_id) % 5 == 0 else doc
        for doc in LABELLED_DOCS
    ]
    predictions_df = jobs.language_id(spark, stored(spark, tmp_path, mislabelled))
    assert_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(doc.doc_id, doc.lang) for doc in LABELLED_DOCS],
    )


def test_preserves_edge_case_rows_and_marks_text_without_letters_undetermined(
    spark, code
):
    assert code.languages == list(SYLLABLES)
    rows = identify_languages(
        create_documents_df(spark, EDGE_CASE_DOCS), code
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) and all(row.kept == "extra" for row in rows)
    for row in rows:
        has_no_letters = not any(character.isalpha() for character in row.text or "")
        assert (
            (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
        ) == has_no_letters


def test_prediction_uses_full_text_and_is_independent_of_partitioning(spark, code):
    texts = [
        f"{generate_text(1, 2_000, 'aa')} {generate_text(2, 30_000, 'bb')}",
        "年金口座",
        generate_text(3, 5, "cc"),
        generate_text(4, 5, "dd"),
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    coalesced_rows, partitioned_rows = (
        sorted(identify_languages(df, code).collect())
        for df in (docs_df.coalesce(1), docs_df)
    )
    assert coalesced_rows == partitioned_rows
    assert [None if row.ambiguous else row.lang_pred for row in coalesced_rows] == [
        "bb",
        None,
        "cc",
        "dd",
    ]
    assert_rows(
        drop_ambiguous_languages(docs_df, code), docs_df.filter(F.col("doc_id") != 1)
    )


def test_mixed_language_text_is_ambiguous_at_decision_boundary(spark, code):
    mixed_texts = [
        f"{generate_text(1, 4 * percent, 'aa')} {generate_text(2, 400 - 4 * percent, 'bb')}"
        for percent in range(101)
    ]
    rows = sorted(
        identify_languages(
            create_documents_df(spark, enumerate(mixed_texts)), code
        ).collect()
    )
    boundary = [row.lang_pred for row in rows].index("aa")
    assert rows[boundary].ambiguous and not any(
        row.ambiguous for row in rows[:30] + rows[-30:]
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], "und"), (LABELLED_DOCS[::4], "aa")]
)
def test_handles_zero_or_one_training_language(spark, training, expected):
    model = fit_language_id_model(
        create_documents_df(spark, training), sample_per_language=10
    )
    docs_df = create_documents_df(spark, [(1, "anything"), (2, "42")])
    assert_rows(
        identify_languages(docs_df, model).select("lang_pred"), [(expected,), ("und",)]
    )
    assert_rows(drop_ambiguous_languages(docs_df, model).select("doc_id"), [(1,)])
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
