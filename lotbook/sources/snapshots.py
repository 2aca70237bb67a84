"""Dated snapshots of a report, one Parquet partition per date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lotbook.sources.files import join_path, list_names
from lotbook.sources.scratch import materialize


def write_snapshots(df: DataFrame, folder: str, dates: Sequence[date]) -> DataFrame:
    """Overwrite the ``as_of`` partitions for ``dates`` with the matching rows of ``df``, and return all snapshots."""
    spark = df.sparkSession
    existing_partitions = set(list_names(spark, folder))
    overwrite_dates = {day for day in dates if f"as_of={day}" in existing_partitions}
    if overwrite_dates:
        # Dynamic partition overwrite skips dates that no longer have rows, which would leave stale data.
        df = materialize(df)
        dates_with_rows = {row.as_of for row in df.select("as_of").distinct().collect()}
        for day in overwrite_dates - dates_with_rows:
            df.drop("as_of").limit(0).write.mode("overwrite").parquet(
                join_path(folder, f"as_of={day}")
            )
    writer = df.hint("rebalance", "as_of").write.partitionBy("as_of").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)
