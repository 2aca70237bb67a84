"""Tests for repetition coverage metrics, using brute-force n-gram counting as the reference."""

from collections import Counter
from random import Random

from lotbook.llm import jobs
from lotbook.llm.repetition import RepetitionRules, evaluate_repetition
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_matches_sql_columns,
    create_documents_df,
    generate_text,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "line_coverage",
]


def words_in_repeated_ngrams(words: list[str], n: int) -> list[str]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[position] for position in positions]


def measured(doc: Doc) -> tuple:
    words = split_words(doc.text)
    lines = (doc.text or "").split("\n")
    duplicate_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]
    word_chars, n_symbols = len("".join(words)), sum(
        map((doc.text or "").count, "#*$%&|<>")
    )
    covered_word_lists = [
        split_words(" ".join(duplicate_lines)),
        words_in_repeated_ngrams(words, 2),
        words_in_repeated_ngrams(words, 7),
    ]
    coverages = [
        len("".join(covered_words)) / max(word_chars, 1)
        for covered_words in covered_word_lists
    ]
    return (
        doc.doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(duplicate_lines),
        len(words_in_repeated_ngrams(words, 3)),
        *coverages,
    )


def test_metrics_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "a ",
        "éé ",
        "A\n",
        "#|",
        "\n",
        "\r\n",
        " \t",
        "𝒳\n",
    ]
    docs = [
        *(
            Doc(n, "".join(rng.choices(fragments[: 4 + n % 7], k=n % 90)))
            for n in range(400)
        ),
        *EDGE_CASE_DOCS,
    ]
    result_df = evaluate_repetition(
        create_documents_df(spark, docs),
        RepetitionRules(max_ngram_coverage={2: 1, 7: 1}),
    )
    assert_rows(
        result_df.select("doc_id", *METRIC_COLUMNS, "coverage_2", "coverage_7"),
        map(measured, docs),
    )


def test_each_quality_rule_is_enforced(spark):
    def make_numbered_text(start: int, count: int) -> str:
        return " ".join(f"w{number:03}" for number in range(start, start + count))

    cases = {
        make_numbered_text(0, 50): (False, True),
        make_numbered_text(0, 49): (True, False),
        f"{make_numbered_text(0, 75)} {make_numbered_text(0, 25)}": (False, False),
        f"{make_numbered_text(0, 74)} {make_numbered_text(0, 25)}": (True, False),
        f"{make_numbered_text(0, 90)} {make_numbered_text(0, 10)}": (False, True),
        f"{make_numbered_text(0, 89)} {make_numbered_text(0, 10)}": (False, False),
        "\nsubscribe\n".join(generate_text(seed, 4) for seed in range(20)): (
            False,
            False,
        ),
        None: (True, False),
    }
    result_df = evaluate_repetition(create_documents_df(spark, enumerate(cases)))
    assert_rows(
        result_df.select("text", "base_failed", "kept"),
        [(text, *expected) for text, expected in cases.items()],
    )


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql_columns(
        jobs.repetition_quality(spark, sample_dir), sample_dir, "repetition_counts"
    )


def test_handles_empty_input_and_null_text(spark):
    assert evaluate_repetition(create_documents_df(spark, [])).collect() == []
    assert_rows(
        evaluate_repetition(create_documents_df(spark, [(1, None)])).select(
            *METRIC_COLUMNS
        ),
        [(0, 0, 0, 0, 0, 0.0)],
    )
