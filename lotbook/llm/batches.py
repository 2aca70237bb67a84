"""Helpers for running NumPy code on DataFrames in Arrow batches of bounded size."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook.llm.arrays import slice_by_weight, run_offsets
from lotbook.llm.rows import unique_column_name

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23
# Intermediate arrays are many times larger than the input text, so each batch is processed in slices.
SLICE_BYTES = 2**20


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def slice_by_size(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``limit`` text bytes or list elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_weight(length_func(values).fill_null(0).to_numpy(), limit)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless the user has set it. Spark's default suits narrow rows."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def _release_memory() -> None:
    """Free broadcasts and unused Arrow memory left by earlier tasks, since Python workers are reused."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: pa.Array | np.ndarray | Sequence, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def with_batch_columns(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[..., Columns],
    *input_cols: Column,
    limit: int = SLICE_BYTES
) -> DataFrame:
    """Add or replace the columns declared in ``schema_ddl``, computing them with an Arrow UDF.

    ``func`` receives a slice of each of the ``input_cols`` (by default just ``text``) and returns one value
    per row for each output column. All other columns stay in the JVM, where Spark can prune them.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        _release_memory()
        outputs = (
            func(*[column[row_slice] for column in columns])
            for row_slice in slice_by_size(columns[0], limit)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(output, arrow_schema).to_struct_array()
                for output in outputs
            ]
        )

    batch_udf = F.arrow_udf(annotate_batch, spark_schema)
    result_col = unique_column_name(df, "_result")
    annotated_df = df.withColumn(
        result_col, batch_udf(*(input_cols or [valid_utf8_text()]))
    )
    return annotated_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of rows that match ``schema_ddl``."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema_ddl,
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans batches. Yield (batch, group offsets) pairs."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        offsets = run_offsets(*[combined[key].to_numpy() for key in keys])[:-1]
        if len(offsets) > 1:
            yield combined[: offsets[-1]], offsets
        carryover = [combined[offsets[-1] :]]
    for last_group in carryover:
        yield last_group, np.array([0, len(last_group)])
