"""Test that recommendations are ranked in the same task that filters out seen items."""

import re

from matinee.operators.recommend import recommend_unseen
from matinee.sources.scratch import materialize


def test_non_skewed_customers_are_not_reshuffled_for_ranking(spark, capsys):
    interests_df = spark.range(50).selectExpr(
        "id AS customer", "id AS shelf", "1 AS max_skipped"
    )
    lists_df = materialize(
        spark.range(500).selectExpr("id AS item", "id % 50 AS shelf"), "lists"
    )
    excluded_df = spark.range(50).selectExpr("id AS customer", "id AS item")
    recs_df = recommend_unseen(
        interests_df,
        lists_df,
        excluded_df,
        list_key=["shelf"],
        order=["item"],
        rank_within=["customer"],
        limit=3,
    )
    expected = [
        (customer, customer + 50 * rank) for customer in range(50) for rank in (1, 2, 3)
    ]
    assert sorted((row.customer, row.item) for row in recs_df.collect()) == expected
    recs_df.explain("formatted")
    row_counts = [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([^,)]+)", capsys.readouterr().out
        )
    ]
    # Four candidates and one exclusion are shuffled per customer; the top three rows are not reshuffled.
    assert 50 * (4 + 1) in row_counts and len(expected) not in row_counts
