"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matinee.session import is_local, using_settings
from matinee.sources.files import Location, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
COMPACT_CODEC = "zstd"

_app_scratch_dirs: dict[str, str] = {}
_app_scratch_dirs_lock = Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the application's scratch directory, which is deleted on exit."""
    return f"{_scope.get() or _get_app_scratch_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Intended for long-running jobs."""
    scope_dir = TemporaryFolder(Location(spark, _get_app_scratch_dir(spark)), "scope")
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also gives the
    planner accurate size statistics, so downstream joins only broadcast it if it is actually small.
    """
    return write_and_read(
        rows, new_scratch_path(rows.sparkSession, label), partition_by
    )


def materialize_compact(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` with stronger, slightly slower compression, for tables kept until the job ends."""
    return write_and_read(
        rows, new_scratch_path(rows.sparkSession, label), compression=COMPACT_CODEC
    )


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate tables and shuffle files."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark), using_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        return write_and_read(build_df(), path)


def write_and_read(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist, and read the result back."""
    rows.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest iteration."""

    def __init__(self, spark: SparkSession, label: str):
        self._parent = Location(spark, new_scratch_path(spark, label))
        self._latest: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._latest = self._latest, TemporaryFolder(self._parent, "pass")
        checkpointed_df = write_and_read(rows, (self._latest / "rows").path)
        if previous_dir:
            previous_dir.remove()
        return checkpointed_df


def _get_app_scratch_dir(spark: SparkSession) -> str:
    with _app_scratch_dirs_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _app_scratch_dirs:
            _app_scratch_dirs[checkpoint_dir] = TemporaryFolder(
                Location(spark, checkpoint_dir), "matinee"
            ).path
        return _app_scratch_dirs[checkpoint_dir]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matinee-"))
    return sc.getCheckpointDir()
