"""Tests for the films excluded from actor recommendations."""

from matinee.plans.campaign import Campaign
from matinee.sources.tables import Sources
from tests.compare import rows


def test_adding_recommendations_does_not_reshuffle_stored_history(
    spark, shuffled_bytes
):
    watched = spark.range(10_000).selectExpr(
        "nullif(id DIV 10, 0) AS customer_id", "id AS film_id"
    )
    recommended = spark.createDataFrame(
        [(None, 3), (None, 50), (1, 50), (1, 50)], watched.schema
    )
    stored_tables = {
        "category_film_exclusions": watched,
        "category_recommendations": recommended,
    }
    excluded = Campaign(
        Sources(spark, "unused"), kept=stored_tables
    ).actor_film_exclusions()
    assert shuffled_bytes(excluded) < 1000
    assert rows(excluded) == rows(watched.union(recommended).distinct())
