"""Tests that a build avoids unnecessary shuffles of credits and rentals."""

import re

from matinee.operators.skew import find_skewed_keys
from matinee.plans import categories, facts
from matinee.plans.campaign import Campaign
from matinee.session import ROWS_PER_TASK_KEY
from matinee.sources.scratch import materialize
from matinee.sources.tables import Sources
from tests.compare import rows
from tests.shop import Shop


def test_duplicate_credits_are_aggregated_without_extra_shuffle(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    film_actor = spark.range(6).selectExpr(
        "id % 2 AS film_id", "id % 2 + 7 AS actor_id"
    )
    film = spark.range(3).selectExpr("id % 2 AS film_id")
    credits = facts.film_credits(
        film, film_actor, spark.range(9).selectExpr("id AS actor_id", "id AS name_rows")
    )
    credits.explain()
    assert not re.search(
        r"hashpartitioning\(film_id#\w+, actor_id", capsys.readouterr().out
    )
    assert rows(credits) == [(0, 7, 3 * 7 * 2), (1, 8, 3 * 8)]


def test_duplicate_rentals_count_once_for_skewed_and_unskewed_films(spark, configure):
    configure({ROWS_PER_TASK_KEY: 50})
    rentals = spark.range(420).selectExpr(
        "greatest(id DIV 10, 39) AS film_id", "if(id < 410, id % 90, NULL) rental_id"
    )
    skewed_keys = materialize(
        find_skewed_keys(rentals.groupBy("film_id").count(), "film_id", weight="count"),
        "large",
    )
    assert rows(skewed_keys) == [(39, 8)]
    assert rows(facts.count_rentals_per_film(rentals, skewed_keys)) == [
        (39, 90),
        (40, 10),
        (41, 0),
    ]


def test_exclusions_are_prefiltered_to_top_category_rentals(
    spark, tmp_path, monkeypatch
):
    shop = Shop()
    shop.actor(1)
    for film, name in enumerate(["Noir", "Farce", "Epic"], start=1):
        shop.film(film, categories=[name], cast=[1])
        for customer in [*range(20)] * film:
            shop.rent(customer, film)
    original_recommend = categories.recommend_unseen
    exclusions = set()

    def recommend_spy(interests, lists, excluded, **kwargs):
        exclusions.update(rows(excluded))
        return original_recommend(interests, lists, excluded, **kwargs)

    monkeypatch.setattr(categories, "recommend_unseen", recommend_spy)
    build = Campaign(Sources(spark, shop.write(tmp_path)))
    build.keep_inputs()
    assert build.category_recommendations().isEmpty()
    assert (
        exclusions >= {(customer, film) for customer in range(20) for film in (2, 3)}
        and len(exclusions) < 45
    )
