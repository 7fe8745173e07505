"""Skew-tolerant joins.

None of these joins forces a broadcast: Spark broadcasts a side when its measured size allows, and
otherwise shuffles. In a shuffle join, adaptive query execution (AQE) splits a hot key across
tasks, provided the join does not share its partitioning with an upstream or downstream
aggregation. `hide_partitioning` and `join_aggregated` prevent that sharing.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from matinee.operators.reshape import prefix_columns

MAX_KEY_RANGES = 32


def star_join(facts: DataFrame, *dimensions: tuple[DataFrame, str]) -> DataFrame:
    """Inner-join `facts` to each (dimension, key) in turn. Duplicate keys fan out; nulls never match."""
    for dimension, key in dimensions:
        facts = facts.join(dimension, key)
    return facts


def hide_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Wrap `key` in a no-op expression so the planner no longer sees the rows as partitioned by it."""
    return rows.withColumn(key, greatest(key, key))


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a DataFrame just aggregated or joined on `key`, preserving AQE skew handling."""
    return rows.join(hide_partitioning(aggregated, key), key, how)


def pairs_in_blocks(
    rows: DataFrame, group: str, member: str, block_size: int
) -> DataFrame:
    """Return each unordered pair of rows in a `group` once, prefixing the second row's columns with `other_`.

    Each group is hashed into blocks of about `block_size` rows, and each pair of blocks gets its own
    join key, which limits the output per key to about `block_size` squared. `rows` must be
    materialized, and `member` must be unique within a group.
    """
    group_sizes = rows.groupBy(group).count().filter("count > 1")
    block_counts = group_sizes.select(
        group, ceil(col("count") / block_size).alias("blocks")
    )
    blocked = join_aggregated(rows, block_counts, group).withColumn(
        "block", pmod(xxhash64(member), "blocks")
    )
    left = blocked.withColumn("partner", expr("explode(sequence(block, blocks - 1))"))
    right = prefix_columns(
        blocked.withColumn("partner", expr("explode(sequence(0, block))")), "other"
    )
    join_condition = (
        f"{group} = other_{group} AND block = other_partner AND partner = other_block"
    )
    pairs = left.join(
        right,
        expr(
            f"{join_condition} AND (block < other_block OR {member} < other_{member})"
        ),
    )
    return pairs.select(*rows.columns, *prefix_columns(rows, "other").columns)


def cluster_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Range-partition and sort by `key` before a write, so `key_range_predicate` can skip data on read."""
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)


def key_range_predicate(rows: DataFrame, key: str) -> Column:
    """Build a predicate of at most MAX_KEY_RANGES ranges that covers every value of `key` in `rows`.

    The predicate is pushed down to Parquet scans, which skip row groups and pages outside the ranges.
    """
    ranges = (
        rows.select(key)
        .distinct()
        .repartitionByRange(MAX_KEY_RANGES, key)
        .groupBy(spark_partition_id())
    )
    bounds = ranges.agg(F.min(key), F.max(key), bool_or(isnull(key))).collect()
    conditions = [
        col(key).between(low, high) for _, low, high, _ in bounds if low is not None
    ]
    conditions += [isnull(key) for *_, has_null in bounds if has_null]
    return reduce(or_, conditions, lit(False))


def null_safe_semi_join(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `keys_df`, using null-safe equality."""
    return _filter_by_keys(rows, keys_df, key, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `keys_df`, using null-safe equality."""
    return _filter_by_keys(rows, keys_df, key, "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = keys_df.select(
        *(col(name).alias(f"listed_{name}") for name in key)
    ).distinct()
    return rows.join(
        distinct_keys,
        [col(name).eqNullSafe(col(f"listed_{name}")) for name in key],
        how,
    )
