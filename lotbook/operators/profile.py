"""Single-pass column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.numbers import coalesce_zero

# A HyperLogLog sketch with 2^14 buckets has a standard error of about 0.8 percent.
VALUE_SKETCH_BITS = 14
# Each scan task builds one sketch per column. They are pre-merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def _partial_column_stats(name: str) -> Column:
    sketch = F.hll_sketch_agg(name, VALUE_SKETCH_BITS)
    return F.struct(
        F.count("*").alias("rows"),
        F.count(name).alias("filled"),
        sketch.alias("sketch"),
    ).alias(name)


def _merge_column_stats(name: str) -> Column:
    stats = F.col(name)
    return F.struct(
        F.lit(name).alias("column_name"),
        coalesce_zero(F.sum(stats["rows"])).alias("row_count"),
        coalesce_zero(F.sum(stats["rows"] - stats["filled"])).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg(stats["sketch"])).alias(
            "distinct_values"
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count."""
    # Hash first so that the sketch supports every data type and counts empty strings, which it would otherwise skip.
    hashed = df.withColumns(
        {name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in df.columns}
    )
    grouped = hashed.withColumn(
        "_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_group")
    partial_stats = grouped.agg(*map(_partial_column_stats, df.columns))
    return partial_stats.agg(
        F.array(*map(_merge_column_stats, df.columns)).alias("columns")
    ).select(F.inline("columns"))
