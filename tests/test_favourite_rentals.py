"""Tests that actor exclusions are prefiltered to rentals featuring a favourite actor."""

from matinee.plans import actors
from tests.compare import rows


def test_filters_out_rentals_without_favourite_actor(spark):
    credits_expr = "if(id < 10, NULL, array(struct(id DIV 100 AS actor_id), struct(-1L AS actor_id))) AS credits"
    linked_rentals = spark.range(10_000).selectExpr(
        "id % 100 AS customer_id", "id AS film_id", credits_expr
    )
    favourites = spark.range(100).selectExpr("id AS customer_id", "id AS actor_id")
    film_ids = {
        film
        for (film,) in rows(
            actors.filter_rentals_by_favourites(linked_rentals, favourites).select(
                "film_id"
            )
        )
    }
    assert film_ids >= {*range(10), *range(0, 10_000, 101)} and len(film_ids) < 1000
