"""Input tables at ``<data_dir>/<name>.parquet``, each a single file or an optionally partitioned directory."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.schemas import SCHEMAS
from lotbook.sources.files import join_path, is_file

# Approximate input size per micro-batch when processing a backlog.
BYTES_PER_TRIGGER = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, resolving columns by name."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .select(*SCHEMAS[name].names)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream with its declared schema."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The streaming file source rejects a single-file path, but accepts a glob that matches it.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_TRIGGER
    )
    return reader.parquet(path).select(*SCHEMAS[name].names)
