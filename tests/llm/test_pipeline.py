"""Tests for the corpus pipeline stages, run in sequence, and for the CLI."""

from collections import Counter

import corpus_pipeline
from lotbook.llm.__main__ import JOBS, main
from lotbook.llm.jobs import read_documents
from lotbook.sources.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, SYLLABLES, Doc, generate_text, stored

CLEAN_DOCS = [
    Doc(n, generate_text(n, 100, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(list(SYLLABLES) * 15)
]
DUPLICATE_DOC = CLEAN_DOCS[0]._replace(
    doc_id=100, text=CLEAN_DOCS[0].text.replace(" ", "\n")
)
NEAR_DUPLICATE_DOC = CLEAN_DOCS[1]._replace(
    doc_id=101, text=f"{CLEAN_DOCS[1].text} pfung"
)


def test_pipeline_applies_each_stage_and_retains_clean_documents(spark, tmp_path):
    data_dir = stored(
        spark,
        tmp_path,
        [*CLEAN_DOCS, DUPLICATE_DOC, NEAR_DUPLICATE_DOC, *EDGE_CASE_DOCS],
    )
    stage_dfs = [read_documents(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    raw, lang_filtered, exact_deduped, near_deduped, mixed = (
        Counter(row[:4] for row in df.collect()) for df in stage_dfs[:-1]
    )

    assert lang_filtered <= raw and set(EDGE_CASE_DOCS[:4]) <= set(
        raw - lang_filtered
    ) <= set(EDGE_CASE_DOCS)
    assert lang_filtered - exact_deduped == Counter(
        [DUPLICATE_DOC, EDGE_CASE_DOCS[7], EDGE_CASE_DOCS[10]]
    )
    assert exact_deduped - near_deduped == Counter([NEAR_DUPLICATE_DOC])
    assert (
        set(CLEAN_DOCS) <= set(mixed) <= set(near_deduped) and max(mixed.values()) == 3
    )

    tokens_df = corpus_pipeline.run(spark, data_dir)
    assert_rows(tokens_df, stage_dfs[-1])
    assert_rows(
        tokens_df.select("doc_id", "lossless"),
        [(doc[0], True) for doc in mixed.elements()],
    )


def test_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, stored(spark, tmp_path, []))
    assert (
        tokens_df.columns == ["doc_id", "lang", "source", "ids", "n_tokens", "lossless"]
        and tokens_df.isEmpty()
    )


def test_cli_saves_job_output(spark, tmp_path):
    main(
        [
            "license_scan",
            stored(spark, tmp_path, CLEAN_DOCS),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert len(JOBS) == 10 and spark.read.parquet(
        str(tmp_path / "result")
    ).count() == len(CLEAN_DOCS)
