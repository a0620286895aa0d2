"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from tollbook.sources.files import FileSystemClient

# Hashes and addresses are hex strings, which the default codec fails to compress.
COMPRESSION = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tollbook-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for the output of a one-off run."""
    return f"{shared_folder(spark)}/tollbook-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back. Files are kept until application exit.

    This truncates lineage and tolerates executor loss. Unlike a checkpoint, the Parquet copy
    supports column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    return _write_and_read(df, _working_folder(spark, shared_folder(spark)))


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialize ``df`` and return it with the value of the aggregate ``metric`` (0 if null)."""
    # An Observation would avoid this small job, but in Spark 4.1 it leaves the session unable to
    # serialise binary classification models.
    materialized_df = materialize(df)
    return materialized_df, _compute_metric(materialized_df, metric)


@contextmanager
def set_aside(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block, then delete its files."""
    parent = shared_folder(df.sparkSession)
    temp_dir, cleanup = FileSystemClient(df.sparkSession, parent).disposable_folder(
        parent
    )
    try:
        yield _write_and_read(df, temp_dir)
    finally:
        cleanup()


class IterationStore:
    """Materializes each iteration's state, retaining only the latest ``keep`` states."""

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._disposers = deque()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the next state and delete the oldest if more than ``keep`` are stored."""
        spark = df.sparkSession
        parent = _working_folder(spark, shared_folder(spark))
        temp_dir, cleanup = FileSystemClient(spark, parent).disposable_folder(parent)
        materialized_df = _write_and_read(df, temp_dir)
        self._disposers.append(cleanup)
        if len(self._disposers) > self._keep:
            self._disposers.popleft()()
        return materialized_df

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
        """Store the next state and compute ``metric`` on it, as in ``materialize_with_metric``."""
        materialized_df = self.store(df)
        return materialized_df, _compute_metric(materialized_df, metric)


def _write_and_read(df: DataFrame, directory: str) -> DataFrame:
    path = f"{directory}/{uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _compute_metric(df: DataFrame, metric: Column) -> float:
    return df.agg(zeroifnull(metric)).first()[0]


@cache
def _working_folder(spark: SparkSession, parent: str) -> str:
    return FileSystemClient(spark, parent).temporary_folder(parent)
