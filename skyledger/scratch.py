"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.files import OwnFolder, SharedPath, write_and_read
from skyledger.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> SharedPath:
    """Return the configured checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def new_scratch_dir(spark: SparkSession, purpose: str) -> OwnFolder:
    """Return a unique scratch path under the checkpoint directory."""
    return OwnFolder(get_checkpoint_dir(spark), f"skyledger-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch directory and read it back.

    This truncates its lineage and gives Spark accurate size statistics for join planning. The files
    are deleted when the enclosing `short_lived_results` block exits, or else on application exit.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession, "step")
    materialized = write_and_read(rows, scratch_dir)
    if scope := _scope.get():
        scope.callback(scratch_dir.discard)
    else:
        scratch_dir.discard_on_exit()
    return materialized


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete the block's materialized results on exit, so long-running jobs do not leak files."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    with ExitStack() as cleanup:
        if not rows.is_cached:
            cleanup.callback(rows.persist().unpersist)
        yield rows
