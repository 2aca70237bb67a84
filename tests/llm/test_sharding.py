"""Test best-fit-decreasing sharding against a sequential reference implementation."""

from collections import Counter, defaultdict
from itertools import groupby
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotbook.llm import jobs
from lotbook.llm.best_fit import find_bin_capacity, pack_bins, pop_best_fit, insert_gap
from lotbook.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_documents_df,
    generate_text,
    stored,
)


def reference_best_fit(sizes_desc: list[int], capacity: int) -> list[int]:
    free_space, bins = [], []
    for size in sizes_desc:
        _, best = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (best == len(free_space))
        free_space[best] -= size
        bins.append(best)
    return bins


def group_by_shard(rows: list) -> list[list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return [shards.pop(shard_id) for shard_id in range(len(shards))]


def test_histogram_packing_matches_reference():
    for seed in range(200):
        rng = Random(seed)
        sizes = sorted(
            (rng.randrange(rng.choice([8, 60, 130])) for _ in range(seed)), reverse=True
        )
        histogram = list(Counter(sizes).items())
        assert [
            run.bin for run in pack_bins(histogram, 100) for _ in range(run.length)
        ] == reference_best_fit(sizes, 100)
        assert (
            max(reference_best_fit(sizes, find_bin_capacity(histogram, 8)), default=0)
            < 8
        )


def test_gap_tree_stays_balanced():
    tree = None
    for free_space in range(4096):
        tree = insert_gap(tree, (free_space, 0))
    assert tree.height <= 13
    for free_space in range(64, 4096):
        gap, tree = pop_best_fit(tree, 64)
        assert gap == (free_space, 0)
    assert tree.height <= 8 and pop_best_fit(tree, 64)[0] is None


def test_fixed_capacity_shards_match_reference_and_are_written_in_order(
    spark, tmp_path
):
    rng, sizes = Random(1), Counter()
    docs = [
        Doc(rng.randrange(4000), "x" * rng.choice([0, 3, 3, 3, rng.randrange(700)]))
        for _ in range(5000)
    ]
    for doc in docs:
        sizes[doc.doc_id] += len(doc.text)
    groups = sorted(sizes, key=lambda group: (-sizes[group], group))
    expected = dict(
        zip(
            groups,
            reference_best_fit([sizes[group] for group in groups], 5000),
            strict=True,
        )
    )

    sharded_df = assign_shards(
        create_documents_df(spark, docs),
        F.col("doc_id"),
        F.length("text"),
        capacity=5000,
    )
    shards = group_by_shard(sharded_df.collect())
    assert_rows(
        [(row.doc_id, row.shard) for shard in shards for row in shard],
        [(n, expected[n]) for n, *_ in docs],
    )
    assert len(
        [group for shard in shards for group, _ in groupby(row.doc_id for row in shard)]
    ) == len(groups)

    write_shards(sharded_df, str(tmp_path / "shards"))
    (file,) = (tmp_path / "shards" / "shard=3").glob("*.parquet")
    assert pq.read_table(file)["doc_id"].to_pylist() == [
        row.doc_id for row in shards[3]
    ]


def test_large_shard_is_written_by_multiple_tasks_in_contiguous_slot_ranges(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_shards(
        spark.range(2050).selectExpr("0 AS shard", "id AS slot"),
        str(tmp_path / "shards"),
        rows_per_file=100,
    )
    files = list((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slot_ranges = [
        list(range(2050)[start : start + 100]) for start in range(0, 2050, 100)
    ]
    assert (
        sorted(pq.read_table(file)["slot"].to_pylist() for file in files) == slot_ranges
    )
    assert len({file.name.split("-")[1] for file in files}) > 4


def test_job_isolates_oversized_groups_and_balances_remaining_shards(spark, tmp_path):
    docs = [
        *(
            Doc(n, generate_text(n % 3 and n % 900, n % 3 and n % 900 % 400 or 300))
            for n in range(1500)
        ),
        *EDGE_CASE_DOCS,
    ]
    rows = jobs.balanced_shards(spark, stored(spark, tmp_path, docs)).collect()
    encoded = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    assert_rows(
        [row[:4] for row in rows],
        [(doc_id, len(data) + 1, crc32(data), "bytes") for doc_id, data in encoded],
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {data for _, data in encoded}
    )

    longest_doc_shard, duplicates_shard, *other_shards = group_by_shard(rows)
    assert (len(longest_doc_shard), len(duplicates_shard), len(other_shards)) == (
        1,
        500,
        6,
    )
    shard_sizes = [sum(row.size for row in shard) for shard in other_shards]
    assert max(shard_sizes) <= 1.01 * min(shard_sizes)


def test_assign_shards_handles_nulls_empty_input_and_missing_arguments(spark):
    docs_df = create_documents_df(
        spark, [(None, "abc"), (None, "abc"), (1, "abcd"), (2, None)]
    )
    sharded_df = assign_shards(docs_df, F.col("doc_id"), F.length("text"), capacity=5)
    assert_rows(
        sharded_df.select("doc_id", "shard", "slot"),
        [(None, 0, 0), (None, 0, 1), (1, 1, 0), (2, 1, 1)],
    )
    assert (
        assign_shards(
            create_documents_df(spark, []), F.col("doc_id"), F.lit(1), n_shards=8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(docs_df, F.col("doc_id"), F.lit(1))
