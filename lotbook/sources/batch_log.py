"""An append-only Parquet sink for streams, with one partition per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from lotbook.sources import files

_BATCH_FIELD = StructField("batch", LongType())


@dataclass(frozen=True)
class BatchLog:
    """An idempotent sink: a batch replayed after a restart overwrites its own partition, avoiding duplicates."""

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not files.exists(self.spark, self.folder):
            return files.create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(StructType([*self.schema, _BATCH_FIELD]))
            .parquet(self.folder)
            .drop(_BATCH_FIELD.name)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        files.overwrite(
            df, files.join_path(self.folder, f"{_BATCH_FIELD.name}={batch_id}")
        )
