"""Scratch directories on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotbook.settings import Settings
from lotbook.sources.files import join_path, resolve_path, write_new

CHECKPOINT_DIR = "spark.checkpoint.dir"

_temporary_steps: ContextVar[list[str]] = ContextVar("temporary_steps")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the Spark application's scratch directory."""
    app_dir = f"lotbook-{spark.sparkContext.applicationId}"
    return join_path(get_checkpoint_root(spark), app_dir, f"{purpose}-{uuid4().hex}")


def get_output_folder(spark: SparkSession, settings: Settings, name: str) -> str:
    """Return a job's directory under the configured ``output_dir``, or a new scratch path if none is set."""
    return (
        join_path(settings.output_dir, name)
        if settings.output_dir
        else new_scratch_path(spark, name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed only once.

    The result survives executor loss, and downstream steps get column pruning and accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    _temporary_steps.get([]).append(path)
    return write_new(rows, path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories ``materialize`` created in this context. They must not be read afterwards."""
    created_paths: list[str] = []
    token = _temporary_steps.set(created_paths)
    try:
        yield
    finally:
        _temporary_steps.reset(token)
        for path in created_paths:
            file_system, hadoop_path = resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
