"""Tests for source mixing: document sampling, and targets checked against a reference water-filling algorithm."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

from lotbook.llm import jobs
from lotbook.llm.mixing import plan_mix
from lotbook.llm.rows import MAX_BROADCAST_ROWS_CONF
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_documents_df,
    generate_text,
    stored,
    split_words,
)


def make_corpus() -> list[Doc]:
    rng = Random(0)
    sources = rng.choices(
        ["hot", "Z", "a", "𝒳", "￮", "mid", None], [70, 1, 6, 2, 3, 12, 6], k=1500
    )
    return [
        Doc(doc_id, generate_text(doc_id, rng.randrange(300)), None, source)
        for doc_id, source in enumerate(sources)
    ]


def water_filling_targets(sizes: dict, weights: dict) -> dict:
    targets, budget = {}, sum(sizes.values())
    while weights:
        budget_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        allocations = {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in allocations
            if allocations[source] > 3 * sizes[source]
        }
        targets |= capped or allocations
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def create_weights_df(spark, *weights: tuple):
    return spark.createDataFrame(list(weights), "source string, weight int")


def test_job_samples_each_source_close_to_its_water_filling_target(spark, tmp_path):
    docs = [*make_corpus(), *EDGE_CASE_DOCS]
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_filling_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    assert (
        2
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 2
    )

    rows = jobs.source_mix(spark, stored(spark, tmp_path, docs)).collect()
    expected = [
        (
            doc.doc_id,
            len(split_words(doc.text)),
            sizes[doc.source],
            float(targets[doc.source]),
        )
        for doc in docs
    ]
    assert_rows([row[:4] for row in rows], expected)
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.repeats for row in source_rows) <= min(
            3, min(row.repeats for row in source_rows) + 1
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, set_conf):
    docs_df = create_documents_df(spark, make_corpus())
    weights_df = create_weights_df(spark, ("hot", 3), ("mid", 1), (None, 1))
    plan = plan_mix(docs_df, weights_df)
    repeats = +Counter(dict(plan.repeats().select("doc_id", "repeats").collect()))
    mixed_df = plan.apply(docs_df)
    assert (
        mixed_df.schema == docs_df.schema
        and Counter(row.doc_id for row in mixed_df.collect()) == repeats
    )
    assert (
        Counter(
            row.doc_id
            for row in plan_mix(docs_df, weights_df, seed=1).apply(docs_df).collect()
        )
        != repeats
    )

    set_conf(MAX_BROADCAST_ROWS_CONF, 0)
    assert_rows(
        plan_mix(docs_df.repartition(5, "lang", "text"), weights_df).apply(docs_df),
        mixed_df,
    )


def test_oversized_budget_respects_max_epochs_and_skips_unweighted_sources(spark):
    docs_df = create_documents_df(
        spark, [(n, "two words", None, source) for n, source in enumerate("abcde")]
    )
    weights_df = create_weights_df(
        spark, ("a", 2), ("a", -1), ("b", 0), ("c", -1), ("d", None), ("absent", 9)
    )
    repeats_df = plan_mix(docs_df, weights_df, budget=1000, max_epochs=4).repeats()
    assert_rows(
        repeats_df.select("source", "target", "repeats"),
        [("a", 8.0, 4), *[(source, 0.0, 0) for source in "bcde"]],
    )


def test_handles_empty_input(spark, tmp_path):
    assert jobs.source_mix(spark, stored(spark, tmp_path, [])).collect() == []
