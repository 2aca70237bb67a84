"""Tests for the cuckoo filter, exact deduplication and the deduplication index."""

from hashlib import sha256
from random import Random

from lotbook.llm import jobs
from lotbook.llm.copies import CopyIndex, drop_exact_duplicates, find_exact_duplicates
from lotbook.llm.cuckoo import IndexBucket, CuckooFilter, IndexEntry
from lotbook.llm.rows import MAX_BROADCAST_ROWS_CONF
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_matches_sql_columns,
    create_documents_df,
    stored,
)

TEXT_VARIANTS = [
    "a b",
    "a \t\r\n b",
    "a\x0bb",
    " a b",
    "a b\n",
    "A b",
    "a b",
    "a\x1cb",
    "ab",
]


def make_entry(doc_id: int) -> IndexEntry:
    return IndexEntry(sha256(b"%d" % doc_id).digest(), b"%d" % doc_id, doc_id, 1)


def test_bucket_matches_reference_set_after_inserts_deletes_and_overflows():
    rng = Random(0)
    bucket = IndexBucket()
    expected_ids = set()
    for _ in range(30_000):
        entry = make_entry(rng.randrange(8_000))
        if rng.random() < 0.7:
            assert (bucket.insert(entry) is entry) == (
                entry.keep_id not in expected_ids
            )
            expected_ids.add(entry.keep_id)
        else:
            bucket.delete(entry.digest, entry.content)
            expected_ids.discard(entry.keep_id)
    assert {entry.keep_id for entry in bucket} == expected_ids
    assert (
        sum(map(bool, bucket.filter.slots))
        == len(expected_ids)
        > len(bucket.filter.slots) / 3
    )
    assert bucket.filter.rows > CuckooFilter().rows
    assert (
        sum(
            make_entry(doc_id).digest in bucket.filter
            for doc_id in range(10_000, 30_000)
        )
        < 20
    )


def test_digest_collisions_are_resolved_by_content():
    bucket, digest = IndexBucket(), bytes(32)
    first = IndexEntry(digest, b"one", 1, 1)
    second = IndexEntry(digest, b"other", 2, 1)
    assert bucket.insert(first) is first and bucket.insert(second) is second
    bucket.delete(digest, b"neither")
    bucket.delete(digest, b"one")
    assert (
        bucket.find(digest, b"one") is None and bucket.find(digest, b"other") is second
    )


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql_columns(
        jobs.exact_duplicates(spark, sample_dir), sample_dir, "exact_duplicates"
    )


def test_handles_edge_cases_and_large_duplicate_groups_across_batches(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    duplicates = [
        Doc(1000 - i, TEXT_VARIANTS[i % 20 % len(TEXT_VARIANTS)]) for i in range(1000)
    ]
    data_dir = stored(spark, tmp_path, [*duplicates, *EDGE_CASE_DOCS])
    assert_matches_sql_columns(
        find_exact_duplicates(jobs.read_documents(spark, data_dir)),
        data_dir,
        "exact_duplicates",
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark, set_conf):
    set_conf(MAX_BROADCAST_ROWS_CONF, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    expected = [Doc(1, "a\tb", "aa"), Doc(1, "c"), Doc(None, "d"), Doc(3, None)]
    duplicates = [
        Doc(1, "a\tb", "bb"),
        Doc(2, "a b"),
        Doc(None, "c"),
        Doc(None, "d"),
        Doc(4, ""),
    ]
    assert_rows(
        drop_exact_duplicates(create_documents_df(spark, duplicates + expected)),
        create_documents_df(spark, expected),
    )


def test_index_persists_inserts_and_deletes_across_runs(spark, tmp_path):
    def insert_docs(index: CopyIndex, *docs: tuple) -> tuple[list, CopyIndex]:
        decisions, index = index.insert(create_documents_df(spark, docs))
        return (
            sorted(
                map(
                    tuple,
                    decisions.select(
                        "doc_id", "keep_id", "group_size", "kept"
                    ).collect(),
                )
            ),
            index,
        )

    decisions, index = insert_docs(
        CopyIndex.empty(spark, 2),
        (5, "x"),
        (6, "x"),
        *[(n, f"y{n}") for n in range(10, 900)],
    )
    assert decisions[:3] == [(5, 5, 2, True), (6, 5, 2, False), (10, 10, 1, True)]
    index.delete(create_documents_df(spark, [(0, "y10"), (0, "unknown")])).save(
        str(tmp_path / "index")
    )

    decisions, _ = insert_docs(
        CopyIndex.load(spark, str(tmp_path / "index")), (1, "x"), (2, "y10"), (3, "y11")
    )
    assert decisions == [(1, 5, 3, False), (2, 2, 1, True), (3, 11, 2, False)]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
