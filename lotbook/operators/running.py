"""Skew-tolerant running aggregates and row numbering.

Spark processes each window partition in a single task. That is fine for groups with one row per day,
but a holding's trades and a trade's edits are unbounded. Large groups are therefore split into ordered
chunks. Each chunk is its own window partition, and its results are combined with the preceding chunks' totals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotbook.operators.keyed import spread
from lotbook.sources.scratch import materialize

# Spark config key: groups with more rows than this are split into chunks.
MAX_GROUP_ROWS_CONF = "spark.lotbook.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# These limits bound all collected or broadcast data: large group keys, split points, and one row per chunk.
# A large group holds over 1/8,192 of the rows, so there are fewer than 8,192 of them. Split points are sampled
# at a rate that yields at most about MAX_SPLIT_POINTS.
MAX_LARGE_GROUPS = 2**13
MAX_SPLIT_POINTS = 2**15
_SAMPLES_PER_FULL_GROUP = 256
_SPLIT_POINTS_PER_FULL_GROUP = 8
_CHUNK_COLUMN = "_piece"

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is null for an empty frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class RunningWindow:
    """Running aggregate ``columns`` over a group's preceding rows in sort order, excluding the current row."""

    order: Sequence[str]
    direction: Callable[[str], Column]
    columns: Mapping[str, RunningAggregate]

    def passed(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Return a window spec covering all preceding rows, excluding the current row."""
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def before(order: Sequence[str], **columns: RunningAggregate) -> RunningWindow:
    """Define aggregates over the group's rows that precede the current row in ``order``."""
    return RunningWindow(order, F.asc, columns)


def after(order: Sequence[str], **columns: RunningAggregate) -> RunningWindow:
    """Define aggregates over the group's rows that follow the current row in ``order``."""
    return RunningWindow(order, F.desc, columns)


Step = RunningWindow | Callable[[DataFrame], DataFrame]


def apply_running_windows(
    rows: DataFrame,
    keys: Sequence[str],
    *steps: Step,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply running windows partitioned by non-null ``keys``, and any transformations between them.

    A small job first estimates the group sizes; pass ``sized_like`` as a proxy if ``rows`` is expensive to compute.
    Large groups are then split into chunks, and the rest use regular windows. Sampling only affects
    whether and where groups are split; both paths give the same exact result.

    For example, to compute the shares already sold from a lot before each of its sales::

        apply_running_windows(sales, ACCOUNT_LOT_KEY, before(["sell_date", "trade_id"], sold_before=total("shares")))
    """

    def apply_steps(df: DataFrame, sweep: Callable[..., DataFrame]) -> DataFrame:
        df = df.select(*rows.columns)
        for step in steps:
            df = sweep(df, keys, step) if isinstance(step, RunningWindow) else step(df)
        return df.drop(*[name for name in df.columns if name.startswith(_CHUNK_COLUMN)])

    spark = rows.sparkSession
    max_group_rows = int(
        spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )
    group_sizes = _find_large_groups(
        rows if sized_like is None else sized_like, keys, max_group_rows
    ).toArrow()
    if not group_sizes.num_rows:
        return apply_steps(rows, _apply_window)

    large_groups = F.broadcast(spark.createDataFrame(group_sizes))
    cut_rate = min(
        0.5,
        _SPLIT_POINTS_PER_FULL_GROUP / max_group_rows,
        MAX_SPLIT_POINTS / sum(group_sizes["_rows"].to_pylist()),
    )
    chunked_result = apply_steps(
        rows.join(large_groups, list(keys), "left_semi"),
        partial(_apply_window_in_chunks, cut_rate=cut_rate),
    )
    return apply_steps(
        rows.join(large_groups, list(keys), "left_anti"), _apply_window
    ).unionByName(chunked_result)


def _find_large_groups(
    rows: DataFrame, keys: Sequence[str], max_group_rows: int
) -> DataFrame:
    sample_rate = min(1.0, _SAMPLES_PER_FULL_GROUP / max_group_rows)
    group_sizes = (
        rows.select(*keys)
        .sample(sample_rate, seed=0)
        .dropna()
        .groupBy(*keys)
        .agg((F.count("*") / sample_rate).alias("_rows"))
    )
    size_threshold = group_sizes.agg(F.sum("_rows") / MAX_LARGE_GROUPS).scalar()
    return group_sizes.filter(
        F.col("_rows") > F.greatest(F.lit(max_group_rows), size_threshold)
    )


def _apply_window(
    rows: DataFrame, keys: Sequence[str], sweep: RunningWindow
) -> DataFrame:
    window = sweep.passed(keys, sweep.order)
    return rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in sweep.columns.items()
        }
    )


def _apply_window_in_chunks(
    rows: DataFrame, keys: Sequence[str], sweep: RunningWindow, cut_rate: float
) -> DataFrame:
    # Keep the chunk ID column so that later windows with the same ordering can reuse it.
    chunk_col = "_".join([_CHUNK_COLUMN, *sweep.order])
    chunked = materialize(rows)
    if chunk_col not in rows.columns:
        chunked = _with_chunk_id(
            chunked, keys, sweep.order, cut_rate
        ).withColumnRenamed(_CHUNK_COLUMN, chunk_col)
    chunk_key = [*keys, chunk_col]
    columns = sweep.columns.items()
    chunk_totals = chunked.groupBy(*chunk_key).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in columns]
    )

    # Summing decimal sums widens their precision. Cast back so that the later addition does not lose scale.
    prefix_exprs = [
        agg.aggregate(name)
        .over(sweep.passed(keys, [chunk_col]))
        .cast(chunk_totals.schema[name].dataType)
        .alias(name)
        for name, agg in columns
    ]
    prefix_totals = materialize(
        chunk_totals.select(*chunk_key, F.struct(*prefix_exprs).alias("_carry"))
    )
    return (
        _apply_window(spread(chunked, chunk_key), chunk_key, sweep)
        .join(F.broadcast(prefix_totals), chunk_key)
        .withColumns(
            {
                name: agg.combine(F.col("_carry")[name], F.col(name))
                for name, agg in columns
            }
        )
        .select(*chunked.columns, *sweep.columns)
    )


def _with_chunk_id(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], cut_rate: float
) -> DataFrame:
    """Add a chunk ID: the number of the group's sampled split points that sort at or before the row."""
    sort_key = F.struct(*order)
    split_points = materialize(
        rows.select(*keys, sort_key.alias("_cut"))
        .sample(cut_rate, seed=0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )
    max_split_count = split_points.agg(F.max(F.size("_cuts"))).first()[0] or 1
    chunked = rows.join(F.broadcast(split_points), list(keys), "left").withColumn(
        _CHUNK_COLUMN, F.lit(0)
    )
    # Binary search, unrolled to stay within whole-stage codegen.
    for bit in reversed(range(max_split_count.bit_length())):
        candidate_id = F.col(_CHUNK_COLUMN) + 2**bit
        at_or_after_split = F.get("_cuts", candidate_id - 1) <= sort_key
        chunked = chunked.withColumn(
            _CHUNK_COLUMN,
            F.when(at_or_after_split, candidate_id).otherwise(F.col(_CHUNK_COLUMN)),
        )
    return chunked.drop("_cuts")


def numbered(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add consecutive row numbers from 1 in ``order``, without shuffling to a single partition.

    Rows are range-partitioned, sorted and materialized, so their positions are stable across task
    retries. Only one count per partition is collected to the driver.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows_with_id = materialize(
        sorted_rows.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    partition_sizes = dict(rows_with_id.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[
        partition_id
    ]
    index_in_partition = F.col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    return rows_with_id.select(
        (partition_offset + index_in_partition).alias(name), *rows.columns
    )
