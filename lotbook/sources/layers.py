"""Batch data layers: ``raw`` (as received), ``clean`` (validated and typed) and ``quarantine`` (rejected)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators.cleaning import get_accepted_rows, get_rejected_rows
from lotbook.sources.files import join_path, overwrite
from lotbook.sources.scratch import persisted

RAW = "raw"
CLEAN = "clean"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LayerStore:
    """Parquet datasets at ``<root>/<layer>/<dataset>``, each fully overwritten by the step that owns it."""

    spark: SparkSession
    root: str

    def path(self, layer: str, dataset: str) -> str:
        """Return the path of a dataset."""
        return join_path(self.root, layer, dataset)

    def read(self, layer: str, dataset: str) -> DataFrame:
        """Read a dataset written by an earlier step."""
        return self.spark.read.parquet(self.path(layer, dataset))

    def store(self, layer: str, dataset: str, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and read it back."""
        return overwrite(df, self.path(layer, dataset))

    def store_screened(
        self,
        dataset: str,
        validated_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Quarantine rejected rows; ``transform`` accepted rows, write them to the clean layer and read them back."""
        with persisted(validated_df):
            self.store(QUARANTINE, dataset, get_rejected_rows(validated_df))
            return self.store(
                CLEAN, dataset, transform(get_accepted_rows(validated_df))
            )
