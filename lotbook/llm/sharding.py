"""Shard assignment for indivisible groups of rows, using best-fit decreasing bin packing.

The result matches the sequential algorithm exactly, without collecting the groups on one node. Spark
aggregates and ranks the groups, and only a histogram of group sizes is collected. For a total size of T,
there are fewer than sqrt(2 T) + 1 distinct sizes: under 15 million for 100 TB in the worst case.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.llm.best_fit import Run, find_bin_capacity, pack_bins
from lotbook.llm.rows import broadcast_if_small, with_row_ids
from lotbook.operators.keyed import lookup_join
from lotbook.operators.running import numbered
from lotbook.sources.scratch import materialize

ROWS_PER_FILE = 500_000

# Bucket width for the range join: groups are matched to runs on size and rank bucket.
_STRETCH = 1024


def _assign_groups_to_shards(
    groups: DataFrame, capacity: int | None, n_shards: int | None
) -> tuple[DataFrame, int]:
    """Assign each ``group`` a ``shard`` based on its ``size``, and return the assignments and the shard count."""
    ranked = numbered(groups, [F.desc("size"), "group"], "rank").withColumn(
        "rank", F.col("rank") - 1
    )
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(
            size_counts["size"].to_pylist(),
            size_counts["count"].to_pylist(),
            strict=True,
        )
    )
    runs = list(
        pack_bins(histogram, capacity or find_bin_capacity(histogram, n_shards))
    )

    runs_table = pa.table(
        {
            name: pa.array([getattr(run, name) for run in runs], pa.int64())
            for name in Run._fields
        }
    )
    first_rank = F.col("start")
    last_rank = F.col("start") + F.col("length") - 1
    buckets = F.explode(
        F.sequence(F.floor(first_rank / _STRETCH), F.floor(last_rank / _STRETCH))
    )
    bucketed_runs = groups.sparkSession.createDataFrame(runs_table).withColumn(
        "stretch", buckets
    )
    bucketed_runs = broadcast_if_small(
        bucketed_runs, sum(run.length // _STRETCH + 2 for run in runs)
    )
    joined = lookup_join(
        ranked.withColumn("stretch", F.floor(F.col("rank") / _STRETCH)),
        bucketed_runs,
        ["size", "stretch"],
    )
    assignments = joined.filter(F.col("rank").between(first_rank, last_rank)).select(
        "group", F.col("bin").cast("int").alias("shard")
    )
    return assignments, max((run.bin + 1 for run in runs), default=0)


def assign_shards(
    df: DataFrame,
    group: Column,
    size: Column,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Rows with the same ``group``, which may be null, get adjacent slots in one shard. Pass either
    ``capacity``, in the same unit as ``size``, to pack into few shards, or ``n_shards``, to use at most
    that many at roughly the smallest feasible capacity, which keeps them balanced.

    A group that exceeds the capacity gets its own shard. Null or negative sizes count as 0. Groups of equal
    size are ordered by key, and rows within a group by a hash of their values. Duplicate rows get separate
    slots, empty input gives empty output, and existing ``shard`` and ``slot`` columns are overwritten.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("give either a positive capacity or a positive n_shards")
    size = F.greatest(size.cast("long"), F.lit(0))
    items = with_row_ids(
        df.select(group.alias("group"), size.alias("size"), F.struct("*").alias("row"))
    )
    groups = materialize(items.groupBy("group").agg(F.sum("size").alias("size")))
    assignments, n_used_shards = _assign_groups_to_shards(groups, capacity, n_shards)

    # Sorting by row ID lets range partitioning split a group, or even identical rows, across partitions.
    assigned = lookup_join(items, assignments, ["group"], nulls_match=True)
    sort_keys = ["shard", "group", F.xxhash64(F.col("row").cast("string")), "row_id"]
    ordered = numbered(assigned, sort_keys, "place")
    shard_offsets = broadcast_if_small(
        ordered.groupBy("shard").agg(F.min("place").alias("first")), n_used_shards
    )
    slot = F.col("place") - F.col("first")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        lookup_join(ordered, shard_offsets, ["shard"])
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each file holds up to ``rows_per_file`` consecutive slots in order, so large shards are written in parallel.
    """
    partitioned = df.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    writer = partitioned.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(output_dir)
