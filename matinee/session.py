"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

ROWS_PER_TASK_KEY = "spark.matinee.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
# Aggregating and sorting this many narrow rows uses a few hundred MB per task.
ROWS_PER_PARTITION = 1_000_000

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every partition on one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, and record validation would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Rows with one or two numeric columns compress so well that a default-sized partition holds over ten million.
NARROW_ROW_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, using the recommended settings for keys the deployment leaves unset."""
    builder = SparkSession.builder.appName("matinee").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `settings` without overriding values already set on the session."""
    for key, value in get_unset_settings(spark, settings).items():
        spark.conf.set(key, value)


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def get_local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return settings for local mode, where query planning and code generation dominate runtime."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        SHUFFLE_PARTITIONS_KEY: str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.buffer.pageSize": "4m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    On a cluster, executors may still be starting, so the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Return a partition count that uses all cores and keeps per-task memory bounded as data grows."""
    return max(get_parallelism(spark), ceil(row_count / ROWS_PER_PARTITION))


def scale_up_shuffle_partitions(spark: SparkSession, row_count: int) -> None:
    """Increase the initial shuffle partition count if it is too low for `row_count` rows.

    Unlike a repartition, this still lets adaptive query execution split skewed partitions and
    coalesce small ones. The setting is not restored, because a lazy DataFrame is only planned
    when the caller runs an action on it.
    """
    num_partitions = ceil(row_count / ROWS_PER_PARTITION)
    if num_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, str(num_partitions))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single group is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently in the caller's job group and return results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
