"""Tests for patience diff alignment and license scanning."""

from itertools import combinations, pairwise
from random import Random

import pytest

from lotbook.llm import jobs
from lotbook.llm.license_texts import TEMPLATES, LicenseTemplate
from lotbook.llm.licenses import scan_licenses
from lotbook.llm.patience import align, longest_increasing_subsequence
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def rising(pairs) -> bool:
    return all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


def test_longest_increasing_subsequence_has_maximum_length():
    for seed in range(50):
        pairs = list(enumerate(Random(seed).sample(range(9), 9)))
        subsequence = longest_increasing_subsequence(pairs)
        assert rising(subsequence) and not any(
            map(rising, combinations(pairs, len(subsequence) + 1))
        )


def test_alignment_pairs_equal_words_in_order():
    rng = Random(0)
    for _ in range(300):
        text, template = (
            rng.choices("abcdefgh", k=rng.randrange(20)) for _ in range(2)
        )
        alignment = align(text, template)
        assert rising(alignment) and all(text[i] == template[j] for i, j in alignment)


def test_aligns_repeated_words_that_are_unique_within_a_gap():
    assert [position for position, _ in align("A-x-B-x-yyC", "AxBxyyC")] == [
        0,
        2,
        4,
        6,
        8,
        9,
        10,
    ]


def test_each_template_matches_only_its_own_license(spark):
    docs = [
        (i, f"{generate_text(i, 30)}\n{template.text}.\n{generate_text(i, 9)}")
        for i, template in enumerate(TEMPLATES)
    ]
    scanned_df = scan_licenses(create_documents_df(spark, docs)).selectExpr(
        "doc_id", "license", "coverage", "size(matches)"
    )
    assert_rows(
        scanned_df,
        [(i, template.license, 1.0, 1) for i, template in enumerate(TEMPLATES)],
    )


def test_detects_edited_repeated_and_trailing_licenses_but_ignores_fragments(spark):
    words = MIT.split()
    edited_words = [word if i % 12 else "some other" for i, word in enumerate(words, 1)]
    texts = [
        "\n * ".join(edited_words).upper().replace('"', "“"),
        " ".join(Random(0).sample(words, len(words))),
        " ".join(words[: len(words) // 2 + 5]),
        f"All {generate_text(1, 9)} rights {generate_text(2, 9)} reserved. Released under the FOO License. The MIT campus.",
        f"{generate_text(3, 200_000, 'bb')} 𝒳 Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.\n{MIT}\n\n{MIT}",
    ]
    rows = sorted(scan_licenses(create_documents_df(spark, enumerate(texts))).collect())
    assert rows[0].license == "MIT" and rows[0].coverage == pytest.approx(
        11 / 12, abs=0.02
    )
    assert [row.matches for row in rows[1:4]] == [[], [], []]
    assert [
        (match.license, texts[4][match.start : match.end]) for match in rows[4].matches
    ] == [
        ("MIT", MIT[:-1]),
        ("MIT", MIT[:-1]),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
        ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ]


def test_handles_custom_templates_edge_cases_and_empty_input(spark):
    custom_templates = [LicenseTemplate("House", "Только для чтения")]
    scanned_df = scan_licenses(
        create_documents_df(spark, [*EDGE_CASE_DOCS, (1, "«Только для чтения»")]),
        custom_templates,
    )
    expected = [*((doc.doc_id, None, 0.0) for doc in EDGE_CASE_DOCS), (1, "House", 1.0)]
    assert_rows(scanned_df.select("doc_id", "license", "coverage"), expected)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(
            create_documents_df(spark, []),
            [LicenseTemplate("House", "read only", "write")],
        )


def test_job_finds_license_notices_in_sample_data(spark, sample_dir):
    expected_df = jobs.read_documents(spark, sample_dir).filter(
        "text RLIKE '(?i)(licensed|released) under|rights reserved'"
    )
    assert expected_df.count()
    assert_rows(
        jobs.license_scan(spark, sample_dir).filter("coverage > 0").select("doc_id"),
        expected_df.select("doc_id"),
    )
