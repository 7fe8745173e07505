"""Helpers for unioning DataFrames, adding literal columns and pivoting ranked rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def prepend_literal_columns(rows: DataFrame, **tags: Any) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return rows.select(*(lit(value).alias(name) for name, value in tags.items()), "*")


def prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to `<prefix>_<name>` to avoid ambiguity in a self-join."""
    return rows.toDF(*(f"{prefix}_{name}" for name in rows.columns))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Build a small DataFrame of literal rows in the JVM, without starting a Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))


def pivot_slots(
    rows: DataFrame, key: str, value_col: str, slots: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Pivot to one row per key and one column per slot, taking the maximum `value_col` of matching rows.

    `slots` maps each output column name to the column values a row must match.
    """

    def max_where(filters: Mapping[str, Any]) -> Column:
        condition = reduce(
            and_, (col(name) == value for name, value in filters.items())
        )
        return F.max(when(condition, col(value_col)))

    return rows.groupBy(key).agg(
        *(max_where(filters).alias(slot) for slot, filters in slots.items())
    )
