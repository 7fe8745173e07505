"""Profiling of keys, joins and columns. Each profile counts per value first, so hot keys add no cost."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from matinee.operators.joins import join_aggregated
from matinee.operators.reshape import union_all

# Join assumption -> (predicate matching the violating keys, column holding their row count).
_ASSUMPTIONS = {
    "left_keys_all_match": ("right_rows = 0", "left_rows"),
    "right_keys_all_used": ("left_rows = 0", "right_rows"),
    "left_key_unique": ("left_rows > 1", "left_rows"),
    "right_key_unique": ("right_rows > 1", "right_rows"),
}


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count `left_rows` and `right_rows` for each non-null `key_value` in either DataFrame."""
    combined = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    return (
        combined.filter(isnotnull(key))
        .groupBy(col(key).alias("key_value"))
        .agg(
            count_if("is_left").alias("left_rows"),
            F.expr("count_if(NOT is_left)").alias("right_rows"),
        )
    )


def join_key_histogram(key_counts: DataFrame) -> DataFrame:
    """Aggregate `count_rows_per_key` output into a `key_count` for each combination of row counts."""
    return key_counts.groupBy("left_rows", "right_rows").agg(
        count("*").alias("key_count")
    )


def summarize_key_overlap(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each join's total, unmatched and shared keys per side from `join_key_histogram` output."""
    predicates = {
        "left_keys": "left_rows > 0",
        "right_keys": "right_rows > 0",
        "left_only": "right_rows = 0",
        "right_only": "left_rows = 0",
        "shared_keys": "left_rows > 0 AND right_rows > 0",
    }
    return histogram.groupBy(*group_cols).agg(
        *(
            F.expr(f"sum(if({predicate}, key_count, 0))").alias(name)
            for name, predicate in predicates.items()
        ),
        F.max("left_rows").alias("left_max_rows"),
        F.max("right_rows").alias("right_max_rows"),
    )


def count_violations(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count violating keys and rows per join and `assumption` from `join_key_histogram` output."""
    checks = [
        f"named_struct('assumption', '{name}', 'fails', {predicate}, 'rows', {count_col})"
        for name, (predicate, count_col) in _ASSUMPTIONS.items()
    ]
    return (
        histogram.selectExpr(
            *group_cols, "key_count", f"inline(array({', '.join(checks)}))"
        )
        .groupBy(*group_cols, "assumption")
        .agg(
            F.expr("sum(if(fails, key_count, 0))").alias("violating_keys"),
            F.expr("sum(if(fails, key_count * rows, 0))").alias("violating_rows"),
        )
        .withColumn("holds", col("violating_keys") == 0)
    )


def row_distribution(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count keys per join, `side` and `record_count` from `join_key_histogram` output."""
    renamed = histogram.withColumnsRenamed({"left_rows": "left", "right_rows": "right"})
    return (
        renamed.unpivot(
            [*group_cols, "key_count"], ["left", "right"], "side", "record_count"
        )
        .filter("record_count > 0")
        .groupBy(*group_cols, "side", "record_count")
        .agg(F.sum("key_count").alias("key_count"))
    )


def find_orphan_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys in `count_rows_per_key` output that appear on only one side."""
    return key_counts.filter("left_rows = 0 OR right_rows = 0").selectExpr(
        "key_value",
        "if(right_rows = 0, 'left', 'right') AS found_in",
        "left_rows + right_rows AS row_count",
    )


def key_multiplicity(df: DataFrame, key: str, **measures: Column) -> DataFrame:
    """Count keys by `record_count` for each per-key aggregate in `measures`.

    Rows with a null key form a group whose value is reported but does not add to `key_count`.
    """
    per_key = df.groupBy(key).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        per_key.unpivot(key, list(measures), "measure", "record_count")
        .groupBy("measure", "record_count")
        .agg(count(key).alias("key_count"))
        .orderBy("measure", "record_count")
    )


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Count keys by `record_count`, along with how many of them have conflicting rows."""
    versions = (
        df.filter(isnotnull(key)).groupBy(*df.columns).agg(count("*").alias("copies"))
    )
    per_key = versions.groupBy(key).agg(
        F.sum("copies").alias("record_count"), (count("*") > 1).alias("conflicting")
    )
    return per_key.groupBy("record_count").agg(
        count("*").alias("key_count"), count_if("conflicting").alias("conflicting_keys")
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return one row per column and distinct value, with an `is_null` flag and its count in `rows`.

    `df` should be materialized. Each column is scanned and counted separately, so a task holds the
    values of only one column.
    """
    return union_all(
        df.groupBy(col(name).alias("value"))
        .agg(count("*").alias("rows"))
        .select(
            lit(name).alias("column_name"), isnull("value").alias("is_null"), "rows"
        )
        for name in df.columns
    )


def profile_columns(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row, null, distinct and top-value counts per column from `value_counts` output."""
    return counts.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        F.expr("sum(if(is_null, rows, 0))").alias("null_count"),
        F.expr("count_if(NOT is_null)").alias("distinct_count"),
        F.expr("max(if(is_null, 0, rows))").alias("top_value_rows"),
    )


class JoinStep(NamedTuple):
    """A planned inner join to `table` on `key`. `entering` holds the input count per key in `rows`."""

    entering: DataFrame
    table: DataFrame
    key: str

    def audit(self) -> DataFrame:
        """Return one row of input, dropped, fanned-out and output counts without running the full join."""
        match_counts = self.table.groupBy(self.key).agg(count("*").alias("matches"))
        metrics = {
            "rows_in": "rows",
            "rows_lost": "if(matches IS NULL, rows, 0)",
            "rows_multiplied": "if(matches > 1, rows, 0)",
            "rows_out": "rows * matches",
        }
        return self.entering.join(match_counts, self.key, "left").agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0)").alias(name)
                for name, expr in metrics.items()
            )
        )

    def leaving(self, next_key: str) -> DataFrame:
        """Count the join's output rows per `next_key`."""
        pair_counts = self.table.groupBy(*dict.fromkeys([self.key, next_key])).count()
        joined = join_aggregated(pair_counts, self.entering, self.key)
        return joined.groupBy(next_key).agg(F.expr("sum(rows * count)").alias("rows"))
