"""Materialize intermediate results in the cluster's shared checkpoint directory.

Jobs write a result here to reuse it or to truncate its lineage. Unlike a cache, a materialized
table survives executor loss. It also has accurate size statistics, which Spark uses to decide
whether one side of a join is small enough to broadcast.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from showloom.session import is_local
from showloom.sources import files

# String-heavy tables are about a third smaller than with Spark's default codec, Snappy.
COMPACT_CODEC = "zstd"

_session_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="showloom-"))
    return sc.getCheckpointDir()


def _session_folder(spark: SparkSession) -> str:
    with _lock:
        parent = shared_folder(spark)
        key = (spark.sparkContext.applicationId, parent)
        if key not in _session_folders:
            _session_folders[key] = files.create_session_folder(spark, parent)
        return _session_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, cleaned up on application exit."""
    return (
        f"{_scoped_folder.get() or _session_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, for long-running applications."""
    with files.temporary_folder(spark, _session_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(
    df: DataFrame, label: str, split_by: str | None = None, compact: bool = False
) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    ``split_by`` is a low-cardinality column of simple strings to partition by for separate reads.
    ``compact`` trades CPU time for better compression, which pays off for large text tables.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(
        path, partitionBy=split_by, compression=COMPACT_CODEC if compact else None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_exprs), label), observation.get


def materialize_with_count(
    df: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count all rows, or those matching ``condition``, in one pass."""
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    table, metrics = materialize_with_metrics(df, label, rows=count_expr)
    return table, metrics["rows"]
