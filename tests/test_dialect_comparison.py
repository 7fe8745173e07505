"""Tests that comparing two campaigns costs little more than building one."""

from matinee.jobs import audits, audits_sql
from matinee.operators.merge import compare_columns
from tests.compare import assert_matches_sql, rows


def test_compare_columns_does_not_shuffle_individual_cells(spark, shuffled_bytes):
    left = spark.range(1000).selectExpr(
        "id", *(f"id + {i} AS value_{i}" for i in range(15))
    )
    right = left.withColumn("value_0", left.id % 990).filter("id > 0")
    comparison = compare_columns(left, right, "id")
    assert shuffled_bytes(comparison) < 2 * 1000 * len(left.columns) * 12
    assert rows(comparison) == sorted(
        (1000, name, 11 if name == "value_0" else 1) for name in left.columns
    )


def test_dialect_differences_match_sql_without_broadcast_joins(
    spark, untidy, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_sql(
        audits.dialect_differences(spark, untidy),
        untidy,
        audits_sql.DIALECT_DIFFERENCES,
    )
