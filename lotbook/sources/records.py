"""Lossless, record-level CSV reader.

Spark's CSV reader processes a whole file in one task in multiline mode, maps columns by position,
and drops cells beyond the header width. This module reads files as lines instead, so they remain
splittable. A line starts a new record if it is preceded by an even number of quotes (RFC 4180).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.numbers import coalesce_zero
from lotbook.operators.keyed import lookup_join
from lotbook.operators.running import before, apply_running_windows, total
from lotbook.sources.scratch import materialize

# Matches a quoted or unquoted cell and its trailing comma, anchored to the end of the previous match.
_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


class ExportError(ValueError):
    """Raised when an export cannot be parsed unambiguously."""


class HeaderError(ExportError):
    """Raised when an export's header does not contain each required column exactly once."""


def _assign_record_numbers(text_df: DataFrame) -> DataFrame:
    """Assign each ``line`` its ``record`` number within its ``file``. The header is record 0."""
    lines = text_df.select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "file"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    order_cols = ["split", "position"]
    quote_count = F.length("line") - F.length(F.replace("line", F.lit('"')))

    def drop_empty_records(df: DataFrame) -> DataFrame:
        df = df.withColumn("begins", 1 - coalesce_zero("quotes_before") % 2)
        return df.filter((F.col("begins") == 0) | ~F.col("line").isin("", "\r"))

    with_counts = apply_running_windows(
        lines,
        ["file"],
        before(order_cols, quotes_before=total(quote_count)),
        drop_empty_records,
        before(order_cols, begun=total("begins")),
    )
    return with_counts.select(
        "file",
        (coalesce_zero("begun") + F.col("begins") - 1).alias("record"),
        *order_cols,
        "line",
    )


def _split_records(text_df: DataFrame) -> DataFrame:
    """Split each record into raw ``cells``, quotes included. ``is_whole`` is true if the entire record was parsed."""
    lines = F.sort_array(F.collect_list(F.struct("split", "position", "line")))["line"]
    records = (
        _assign_record_numbers(text_df)
        .groupBy("file", "record")
        .agg(F.array_join(lines, "\n").alias("text"))
    )
    records = records.withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    records = records.withColumn(
        "cells",
        F.regexp_extract_all(F.concat("text", F.lit(",")), F.lit(_CELL_PATTERN), 1),
    )
    return records.select(
        "file",
        "record",
        "cells",
        (F.array_join("cells", ",") == F.col("text")).alias("is_whole"),
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    header_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recursively read the data records of the CSV files at ``path``, skipping empty lines.

    Each row contains the source ``file``; a 1-based ``record_number`` across all files in name order; all
    its ``cells``; ``has_surplus``, true if it has more cells than the header; and the requested ``columns``
    as strings, null when empty. Columns are resolved from each file's own header and may appear in any
    order. ``header_aliases`` maps alternative header names to column names.

    Raises:
        HeaderError: if a header does not contain each column exactly once, or there are no files.
        ExportError: if a quote neither encloses a cell nor is escaped by doubling inside one.
    """
    source = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    records = materialize(
        _split_records(source).withColumn("cells", F.transform("cells", _unquote))
    )

    def resolve_column_name(header: Column) -> Column:
        return F.coalesce(
            *[
                F.when(header == alias, name)
                for alias, name in (header_aliases or {}).items()
            ],
            header,
        )

    def is_missing_or_duplicated(name: Column) -> Column:
        return F.size("header") - F.size(F.array_remove("header", name)) != 1

    file_stats = records.groupBy("file").agg(
        F.transform(
            F.max(F.when(F.col("record") == 0, F.col("cells"))), resolve_column_name
        ).alias("header"),
        F.max("record").alias("records"),
        F.min(F.when(~F.col("is_whole"), F.col("record"))).alias("broken"),
    )
    file_stats = materialize(
        file_stats.withColumn(
            "unclear", F.filter(F.lit(list(columns)), is_missing_or_duplicated)
        )
    )
    is_invalid = F.col("broken").isNotNull() | (F.size("unclear") > 0)
    file_count, first_error = file_stats.agg(
        F.count("*"), F.min(F.when(is_invalid, F.struct("file", "broken", "unclear")))
    ).first()
    if first_error and first_error.broken is not None:
        raise ExportError(
            f"{first_error.file} has a stray quote in record {first_error.broken}"
        )
    if first_error:
        raise HeaderError(
            f"{first_error.file} must name each of these columns once: {', '.join(first_error.unclear)}"
        )
    if file_count < max(len(source.inputFiles()), 1):
        raise HeaderError(f"{path} holds no exported files, or one without a header")

    with_offsets = apply_running_windows(
        file_stats.withColumn("all", F.lit(0)),
        ["all"],
        before(["file"], earlier=total("records")),
    )
    layouts = with_offsets.select(
        "file",
        coalesce_zero("earlier").alias("earlier"),
        F.size("header").alias("width"),
        F.array(
            *[F.array_position("header", name).cast("int") - 1 for name in columns]
        ).alias("places"),
    )
    return lookup_join(records.filter(F.col("record") > 0), layouts, ["file"]).select(
        "file",
        (F.col("earlier") + F.col("record")).alias("record_number"),
        "cells",
        (F.size("cells") > F.col("width")).alias("has_surplus"),
        *[
            F.nullif(F.get("cells", F.col("places")[i]), F.lit("")).alias(name)
            for i, name in enumerate(columns)
        ],
    )
