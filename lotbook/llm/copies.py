"""Exact deduplication using a cuckoo filter index that is hash-partitioned into buckets.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Each batch is
deduplicated before the shuffle, so a text is sent to its bucket once per batch regardless of its duplicate
count. The bucket checks the SHA-256 digest against its filter and verifies any hit against the stored content.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotbook.llm.batches import Columns, map_batches
from lotbook.llm.cuckoo import IndexBucket, CuckooFilter, IndexEntry
from lotbook.llm.rows import doc_key, filter_kept_documents
from lotbook.operators.keyed import lookup_join
from lotbook.sources.files import create_empty_df, write_new
from lotbook.sources.scratch import materialize

# Target bytes of text per bucket. A task keeps one bucket in memory at a time.
BUCKET_BYTES = 2**24

# Row kinds for bucket input and output. Input rows are processed in this order.
_FILTER, _ENTRY, _REMOVAL, _ARRIVAL = range(4)
_FIELDS = "bucket long, kind int, digest binary, content binary, keep_id long, copies long, row_id long"
_NAMES = [field.split()[0] for field in _FIELDS.split(",")]
_OUTPUT_BATCH_ROWS = 1024


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Set ``leader`` to the first row in the batch with the same text. Only leaders keep their content."""
    for batch in batches:
        batch = batch.take(pc.array_sort_indices(batch["doc_key"].field("doc_id")))
        bucket = IndexBucket()
        rows = zip(
            *(batch[name].to_pylist() for name in ("digest", "content", "row_id")),
            strict=True,
        )
        entries = [
            bucket.insert(IndexEntry(digest, content, None, 1, row_id))
            for digest, content, row_id in rows
        ]
        leaders = pa.array([entry.row_id for entry in entries], pa.int64())
        yield {name: batch[name] for name in ("row_id", "doc_key", "digest")} | {
            "leader": leaders,
            "copies": [entry.copies for entry in entries],
            "content": pc.if_else(
                pc.equal(leaders, batch["row_id"]), batch["content"], None
            ),
        }


def _deduplicate_locally(docs: DataFrame) -> DataFrame:
    # Skip single spaces: they are by far the most common whitespace run and are already normalized.
    normalized_text = F.regexp_replace(
        F.col("text").cast("string"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    rows = docs.select(
        doc_key(),
        F.coalesce(normalized_text, F.lit("")).cast("binary").alias("content"),
    )
    rows = rows.withColumns(
        {
            "digest": F.unhex(F.sha2("content", 256)),
            "row_id": F.monotonically_increasing_id(),
        }
    )
    schema = f"{rows.schema.toNullable().toDDL()}, leader long, copies long"
    return materialize(
        map_batches(rows, schema, _deduplicate_batches).withColumn(
            "bytes", F.length("content")
        )
    )


def _build_bucket_requests(
    locally_deduped: DataFrame, kind: int, n_buckets: int
) -> DataFrame:
    return locally_deduped.filter(F.col("row_id") == F.col("leader")).select(
        F.pmod(F.xxhash64("digest"), F.lit(n_buckets)).alias("bucket"),
        F.lit(kind).alias("kind"),
        "digest",
        "content",
        F.col("doc_key.doc_id").alias("keep_id"),
        "copies",
        "row_id",
    )


def _process_bucket(
    bucket_id: int, rows: Iterable[tuple], with_index: bool
) -> Iterator[tuple]:
    bucket, responses = IndexBucket(), []
    for _, kind, *values in rows:
        row = IndexEntry(*values)
        if kind == _FILTER:
            bucket.filter = CuckooFilter(row.content)
        elif kind == _ENTRY:
            bucket.restore(row)
        elif kind == _REMOVAL:
            bucket.delete(row.digest, row.content)
        else:
            responses.append((row.row_id, bucket.insert(row)))
    # An insert is reported as _ARRIVAL if its text was new, or as _REMOVAL if it was a duplicate.
    for row_id, entry in responses:
        yield bucket_id, (
            _ARRIVAL if row_id == entry.row_id else _REMOVAL
        ), None, None, entry.keep_id, entry.copies, row_id
    if with_index:
        yield bucket_id, _FILTER, None, bucket.filter.slots.tobytes(), None, None, None
        for entry in bucket:
            yield bucket_id, _ENTRY, entry.digest, entry.content, entry.keep_id, entry.copies, None


def _process_partition(
    with_index: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    results = (
        row
        for bucket_id, group in groupby(rows, itemgetter(0))
        for row in _process_bucket(bucket_id, group, with_index)
    )
    while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
        yield dict(zip(_NAMES, zip(*chunk, strict=True), strict=True))


def _process_requests(rows: DataFrame, with_index: bool) -> DataFrame:
    """Process rows by bucket and return the responses, plus the updated index state if ``with_index`` is set."""
    sorted_rows = rows.repartition("bucket").sortWithinPartitions(
        "bucket", "kind", F.asc_nulls_last("keep_id"), "row_id"
    )
    return map_batches(sorted_rows, _FIELDS, partial(_process_partition, with_index))


def _build_dedup_decisions(locally_deduped: DataFrame, results: DataFrame) -> DataFrame:
    responses = results.filter(F.col("kind") >= _REMOVAL)
    responses = responses.select(
        F.col("row_id").alias("leader"),
        "kind",
        "keep_id",
        F.col("copies").alias("group_size"),
    )
    return lookup_join(
        locally_deduped.select("row_id", "leader", "doc_key", "digest"),
        responses,
        ["leader"],
    ).select(
        "doc_key.doc_id",
        "keep_id",
        "group_size",
        ((F.col("kind") == _ARRIVAL) & (F.col("row_id") == F.col("leader"))).alias(
            "kept"
        ),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "doc_key",
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``doc_key`` for each row.

    Exactly one row per duplicate group is kept, even if entire rows are repeated. It has the smallest
    ``doc_id``, which is the group's ``keep_id``. Null ids sort last, and null text is treated as empty. Only
    ``doc_id`` and ``text`` are read. Empty input returns no rows. The index is not retained after the call.
    """
    locally_deduped = _deduplicate_locally(docs)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = (
        locally_deduped.agg(F.sum("bytes")).first()[0] or 0
    ) // BUCKET_BYTES + 16 * n_partitions
    return _build_dedup_decisions(
        locally_deduped,
        _process_requests(
            _build_bucket_requests(locally_deduped, _ARRIVAL, n_buckets),
            with_index=False,
        ),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


@dataclass(frozen=True)
class CopyIndex:
    """An immutable index for incremental deduplication. Each update writes a new index and leaves this one valid.

    Set ``n_buckets`` to the expected bytes of distinct text divided by ``BUCKET_BYTES``.
    """

    n_buckets: int
    rows: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, n_buckets: int) -> "CopyIndex":
        """Create an empty index."""
        return cls(n_buckets, create_empty_df(spark, StructType.fromDDL(_FIELDS)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CopyIndex":
        """Load an index written by ``save``."""
        rows = spark.read.parquet(path)
        return cls(rows.schema["bucket"].metadata["n_buckets"], rows)

    def save(self, path: str) -> None:
        """Write the filters and entries to ``path``, which must not already exist."""
        write_new(self.rows.withMetadata("bucket", {"n_buckets": self.n_buckets}), path)

    def _after(
        self, locally_deduped: DataFrame, kind: int
    ) -> tuple[DataFrame, "CopyIndex"]:
        results = materialize(
            _process_requests(
                self.rows.union(
                    _build_bucket_requests(locally_deduped, kind, self.n_buckets)
                ),
                with_index=True,
            )
        )
        return results, CopyIndex(
            self.n_buckets, results.filter(F.col("kind") <= _ENTRY)
        )

    def insert(self, docs: DataFrame) -> tuple[DataFrame, "CopyIndex"]:
        """Insert texts and return the dedup decisions (see ``find_exact_duplicates``) and the updated index.

        An already indexed text retains its ``keep_id``, and its earlier occurrences count towards ``group_size``.
        """
        locally_deduped = _deduplicate_locally(docs)
        results, index = self._after(locally_deduped, _ARRIVAL)
        return _build_dedup_decisions(locally_deduped, results), index

    def delete(self, docs: DataFrame) -> "CopyIndex":
        """Return an index without these texts, so they count as new if reinserted. Unknown texts are ignored."""
        return self._after(_deduplicate_locally(docs), _REMOVAL)[1]
