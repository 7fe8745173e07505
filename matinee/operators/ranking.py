"""Ranking within groups without shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    spark_partition_id,
    struct,
    zeroifnull,
)

from matinee.session import rows_per_task
from matinee.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the rows with dense rank 1 to `limit` in each group, with the rank in `rank_col`.

    Filtering directly on the rank lets Spark apply the limit to each group in every map task, so
    only the top rows are shuffled regardless of group size.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank_col, dense_rank().over(window)).filter(
        col(rank_col) <= limit
    )


def add_running_counts(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    *,
    row_count: int | None = None,
    **counters: Column,
) -> DataFrame:
    """Add running counters over each group, sorted by `order`, as bigint columns.

    Each counter must be a non-decreasing window function that is additive over consecutive ranges:
    `row_number()`, `dense_rank()` or the sum of a non-negative column.

    Small grouped inputs use a plain window. Large or ungrouped inputs are range-partitioned on the
    sort order; each partition is counted independently, then offset by the group's totals from earlier
    partitions. Pass `row_count`, an upper bound on group size, to skip the initial count.
    """
    if group and (rows.count() if row_count is None else row_count) <= rows_per_task(
        rows.sparkSession
    ):
        return _add_window_counts(rows, group, order, counters)

    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "range_no", spark_partition_id()
    )
    local_counts = materialize(
        _add_window_counts(partitioned, ["range_no", *group], order, counters), "ranges"
    )

    totals = local_counts.groupBy("range_no", *group).agg(
        *(F.max(name).alias(name) for name in counters)
    )
    preceding_window = Window.partitionBy(*group).orderBy("range_no")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    join_key = struct("range_no", *group)
    offsets = totals.select(
        join_key.alias("carried_to"),
        count("*").over(preceding_window).alias("earlier_ranges"),
        *(
            F.sum(name).over(preceding_window).alias(f"carried_{name}")
            for name in counters
        ),
    ).filter("earlier_ranges > 0")

    # Only a partition's first group can start earlier, so the broadcast has at most one row per partition.
    return local_counts.join(
        broadcast(offsets), join_key == col("carried_to"), "left"
    ).select(
        *rows.columns,
        *((col(name) + zeroifnull(f"carried_{name}")).alias(name) for name in counters),
    )


def _add_window_counts(
    rows: DataFrame, group: Sequence[str], order: SortOrder, counters: dict[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumns(
        {
            name: counter.over(window).cast("bigint")
            for name, counter in counters.items()
        }
    )
