"""Deduplication to the latest record, and change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnull,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from matinee.operators.reshape import prepend_literal_columns


def get_latest_records(
    df: DataFrame, key: str, recency_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the record with the greatest `recency_cols` for each key, plus any extra `aggregates`.

    `recency_cols` lists all value columns in order of precedence; nulls sort lowest. Partial
    aggregation runs before the shuffle, so even a heavily duplicated key shuffles one row per task.
    """
    grouped = df.groupBy(key).agg(
        F.max(struct(*recency_cols)).alias("newest"), *aggregates
    )
    value_cols = [f"newest.{name}" for name in df.columns if name in recency_cols]
    return grouped.select(key, *value_cols, *grouped.columns[2:])


def find_upserts(
    target: DataFrame, source: DataFrame, key: str, recency_cols: Sequence[str]
) -> DataFrame:
    """Return the `source` rows that would change `target`, with `merge_action` 'inserted' or 'updated'.

    Both DataFrames must have one row per key.
    """
    version = struct(*recency_cols)
    action = when(isnull("stored"), "inserted").when(version > col("stored"), "updated")
    joined = source.join(target.select(key, version.alias("stored")), key, "left")
    changes = joined.select(*source.columns, action.alias("merge_action"))
    return changes.filter("merge_action IS NOT NULL")


def compare_groups(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Classify each key's set of rows as inserted, deleted, updated or unchanged.

    Rows are compared by SHA-256 digest to avoid shuffling wide rows.
    """
    digest = unhex(sha2(to_json(struct(*new.columns)), 256)).alias("digest")
    combined = prepend_literal_columns(old.select(key, digest), is_new=False).union(
        prepend_literal_columns(new.select(key, digest), is_new=True)
    )
    per_digest = combined.groupBy(key, "digest").agg(
        expr("count_if(NOT is_new)").alias("in_old"), count_if("is_new").alias("in_new")
    )
    per_key = per_digest.groupBy(key).agg(
        F.sum("in_old").alias("old_rows"),
        F.sum("in_new").alias("new_rows"),
        expr("every(in_old > 0 AND in_new > 0)").alias("same"),
    )
    action = (
        when(col("old_rows") == 0, "inserted")
        .when(col("new_rows") == 0, "deleted")
        .when(col("same"), "unchanged")
        .otherwise("updated")
    )
    return per_key.select(key, action.alias("merge_action"), "old_rows", "new_rows")


def compare_columns(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """For each column, count all keys (`keys_compared`) and those whose value sets differ (`keys_differing`).

    Null counts as a value, and a key missing from one side has an empty set there. Each key should
    have few rows, since they are shuffled to a single task before being exploded into cells.
    """
    columns = left.columns
    cells = posexplode(array(*(col(name).cast("string") for name in columns)))
    combined = (
        prepend_literal_columns(left, side=1)
        .unionByName(prepend_literal_columns(right, side=2))
        .repartition(key)
    )
    per_value = (
        combined.select(key, "side", cells.alias("column_no", "value"))
        .groupBy(key, "column_no", "value")
        .agg(expr("min(side) = max(side)").alias("one_sided"))
    )
    per_key = per_value.groupBy(key).agg(
        *(
            expr(f"any(one_sided AND column_no = {index})").alias(f"differs_{name}")
            for index, name in enumerate(columns)
        )
    )
    totals = per_key.agg(
        count("*").alias("keys_compared"),
        *(count_if(f"differs_{name}").alias(name) for name in columns),
    )
    return totals.unpivot("keys_compared", columns, "column_name", "keys_differing")
