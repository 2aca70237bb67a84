"""Helpers to identify rows when ``doc_id`` may be null or duplicated, and to join filter decisions back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.operators.keyed import lookup_join, top_n_per_key
from lotbook.sources.scratch import materialize

# Spark config: tables with a few fixed-width columns are broadcast up to this many rows; larger ones are shuffled.
MAX_BROADCAST_ROWS_CONF = "spark.lotbook.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, row_count_bound: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table within the row limit. Runs a count unless an upper bound is given."""
    limit = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    return (
        F.broadcast(df)
        if (df.count() if row_count_bound is None else row_count_bound) <= limit
        else df
    )


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique row ID and materialize the result so that IDs are stable across retries."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Return a non-null join key that is stable across scans. Only duplicate documents share a key."""
    key = F.struct("doc_id", F.xxhash64(F.col("text").cast("string")))
    return key.cast("struct<doc_id: long, text_hash: long>").alias("doc_key")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, which must have a ``doc_key`` for each row.

    Rows with the same ID and text are deduplicated: if any is kept, the first ordered by its other columns is returned.
    Only keys with a dropped row are joined, which avoids shuffling the texts while those keys can be broadcast.
    """
    key_col = unique_column_name(docs, "_key")
    decisions_by_key = decisions.groupBy(F.col("doc_key").alias(key_col)).agg(
        F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("one_kept")
    )
    affected_keys = materialize(decisions_by_key.filter(~F.col("all_kept")))
    n_affected_keys, n_duplicate_keys = affected_keys.agg(
        F.count("*"), F.count_if("one_kept")
    ).first()
    keyed = docs.withColumn(key_col, doc_key())
    kept_docs = lookup_join(
        keyed,
        broadcast_if_small(affected_keys.select(key_col), n_affected_keys),
        [key_col],
        "left_anti",
    )
    if n_duplicate_keys:
        duplicate_keys = broadcast_if_small(
            affected_keys.filter("one_kept").select(key_col), n_duplicate_keys
        )
        rank_col = unique_column_name(keyed, "_place")
        deduplicated = top_n_per_key(
            lookup_join(keyed, duplicate_keys, [key_col], "left_semi"),
            [key_col],
            [F.struct("*").cast("string")],
            1,
            rank_col,
        )
        kept_docs = kept_docs.union(deduplicated.drop(rank_col))
    return kept_docs.drop(key_col)
