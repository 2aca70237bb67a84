"""Path and Parquet helpers that work on any file system Spark supports."""

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A task writes to this many partitions concurrently. Beyond that, it falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32
# Each open file buffers a row group and its dictionaries in memory, so keep both small. Zstd offsets the lost compression.
_OPEN_FILE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.dictionary.page.size": 2**18,
    "compression": "zstd",
}


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def _unsorted_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that writes partition files concurrently, avoiding Spark's default sort and spill.

    This is a session-level setting, so it is applied to a cloned session in case other threads are writing.
    """
    spark = rows.sparkSession
    view = f"rows_{uuid4().hex}"
    rows.createTempView(view)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES + 1
        )
        return cloned_session.table(view).write.options(**_OPEN_FILE_OPTIONS)
    finally:
        spark.catalog.dropTempView(view)


def write_new(
    rows: DataFrame, folder: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write the rows to a Parquet folder that must not exist yet, and read them back."""
    writer = (
        _unsorted_writer(rows).partitionBy(*partition_by)
        if partition_by
        else rows.write
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed ``write_new``."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def overwrite(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet folder with the rows, and read them back."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
