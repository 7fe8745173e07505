"""Skewed key detection, salting and skew-tolerant aggregation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dense_rank,
    expr,
    inline,
    isnotnull,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from matinee.operators.ranking import SortOrder, top_n_per_group
from matinee.session import estimate_num_partitions, rows_per_task

SKETCH_COUNTERS = 10_000
TOP_KEYS_PER_BATCH = 2_000
SKETCH_MERGE_TASKS = 512


def group_by_partition_batch(df: DataFrame) -> GroupedData:
    """Group by batches of input partitions, so no single task has to merge every partition's sketch."""
    return df.withColumn(
        "task_batch", spark_partition_id() % SKETCH_MERGE_TASKS
    ).groupBy("task_batch")


def estimate_frequent_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Estimate which non-null keys hold at least `min_fraction` of the rows, using fixed-size sketches.

    Each partition batch reports its top keys, and any omitted key holds at most 1 / TOP_KEYS_PER_BATCH
    of that batch's rows, so estimates are off by less than 0.1% of the total row count.

    Returns:
        Columns key_value, estimated_rows and the exact total_rows.
    """
    keys_df = df.select(key).filter(isnotnull(key))
    return (
        group_by_partition_batch(keys_df)
        .agg(
            expr(f"approx_top_k({key}, {TOP_KEYS_PER_BATCH}, {SKETCH_COUNTERS})").alias(
                "leaders"
            )
        )
        .select(inline("leaders").alias("key_value", "rows"))
        .groupBy("key_value")
        .agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("total_rows", keys_df.agg(count("*")).scalar())
        .filter(col("estimated_rows") >= col("total_rows") * min_fraction)
    )


def find_skewed_keys(df: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Return each `large_key` that exceeds the per-task row limit, with its salt bucket count in `shares`.

    The optional `weight` column gives the number of rows each input row represents.
    """
    row_count = F.sum(weight) if weight else count("*")
    num_buckets = ceil(row_count / rows_per_task(df.sparkSession)).alias("shares")
    return df.groupBy(col(key).alias("large_key")).agg(num_buckets).filter("shares > 1")


def salt_skewed_keys(
    df: DataFrame, skewed_keys: DataFrame, key: str, by: str
) -> DataFrame:
    """Add a salt column `share`, hashed from `by` for keys from `find_skewed_keys` and null otherwise."""
    joined = df.join(skewed_keys, col(key).eqNullSafe(col("large_key")), "left")
    return joined.select(*df.columns, pmod(xxhash64(by), "shares").alias("share"))


def aggregate_top_n(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    order: SortOrder,
    limit: int,
    row_count: float | None = None,
    unpack: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Aggregate by owner and item, and keep each owner's items with `rank` 1 to `limit`.

    `df` must have the `share` column from `salt_skewed_keys`. An unsalted owner is aggregated and cut
    to its top N in one task; a plain aggregation would spread its items out and reshuffle them all.
    Only salted owners pass all their partial aggregates on to be combined. Each function in `agg_funcs`
    must therefore be valid on its own partial results, as sum and max are.

    Each task holds its aggregates in memory; pass an estimated `row_count` to scale the partition count.
    Rows that pack several items are shuffled as is, then expanded to one row per item by `unpack`.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    partition_args = (
        []
        if row_count is None
        else [estimate_num_partitions(df.sparkSession, row_count)]
    )
    partials = (
        unpack(df.repartition(*partition_args, owner_col, "share"))
        .groupBy(owner_col, "share", item_col)
        .agg(*aggregates)
    )
    rank = dense_rank().over(Window.partitionBy(owner_col, "share").orderBy(*order))
    candidates = partials.withColumn("rank", rank).filter(
        f"rank <= {limit} OR share IS NOT NULL"
    )
    # Keep an unsalted owner's tied top items adjacent in the shuffle, so their equal values compress well.
    repartitioned = candidates.withColumn(
        "lane", when(isnotnull("share"), col(item_col))
    ).repartition(owner_col, "lane")
    combined = (
        repartitioned.groupBy(owner_col, "lane", item_col).agg(*aggregates).drop("lane")
    )
    return top_n_per_group(combined, [owner_col], order, limit, "rank")
