"""Tests that compare the graph and stock allocation jobs with brute-force implementations."""

from collections import Counter, defaultdict

import pytest

from matinee.jobs import network
from matinee.jobs.campaign_sql import with_campaign_ctes
from matinee.jobs.recommendations import stock_limited_offers
from matinee.jobs.recommendations_sql import VIEWED
from tests import brute_force
from tests.compare import rows, fetch_sql_rows

CREDITS_SQL = """SELECT DISTINCT actor_id, film_id
    FROM film_actor SEMI JOIN actor USING (actor_id) SEMI JOIN film USING (film_id)"""


@pytest.fixture(params=["untidy", "medium"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def get_actor_ids(source: str) -> list[int]:
    return [
        actor
        for (actor,) in fetch_sql_rows(
            source, "SELECT DISTINCT actor_id FROM actor ORDER BY 1"
        )
    ]


def test_film_walk_popularity(spark, untidy):
    edges = fetch_sql_rows(untidy, f"FROM {VIEWED}")
    scores = rows(network.film_walk_popularity(spark, untidy))
    assert {film: n for film, n, _ in scores} == Counter(film for _, film in edges)
    expected = brute_force.compute_random_walk_scores(edges, steps=20, damping=0.85)
    assert {film: score for film, _, score in scores} == pytest.approx(
        expected, rel=1e-12
    )


def test_costar_groups(spark, source):
    credits = fetch_sql_rows(source, CREDITS_SQL)
    expected = []
    for component in brute_force.find_connected_components(
        credits, get_actor_ids(source)
    ):
        films = {film for actor, film in credits if actor in component}
        expected += [
            (actor, min(component), len(component), len(films)) for actor in component
        ]
    assert rows(network.costar_groups(spark, source)) == sorted(expected)


def test_costar_distance(spark, source):
    credits = fetch_sql_rows(source, CREDITS_SQL)
    film_counts = Counter(actor for actor, _ in credits)
    nearest_origins = brute_force.nearest_origins(
        credits, sorted(film_counts, key=lambda a: (-film_counts[a], a))[:10]
    )
    expected = [
        (actor, *nearest_origins.get(actor, (None, None)))
        for actor in get_actor_ids(source)
    ]
    assert rows(network.costar_distance(spark, source)) == expected


def test_stock_limited_offers(spark, source):
    recommendations_sql = with_campaign_ctes("""
        SELECT customer_id, total_rental_count, film_id, stock
        FROM by_category JOIN totals USING (customer_id)
        JOIN (SELECT film_id, count(DISTINCT inventory_id) AS stock FROM inventory GROUP BY 1)
        USING (film_id) ORDER BY category_rank, reco_rank, film_id""")
    films_by_customer = defaultdict(set)
    preferences = []
    for customer, priority, film, stock in fetch_sql_rows(source, recommendations_sql):
        if film not in films_by_customer[customer]:
            films_by_customer[customer].add(film)
            preferences.append(
                (customer, priority, film, len(films_by_customer[customer]), stock)
            )
    assert rows(stock_limited_offers(spark, source)) == brute_force.serve_in_turn(
        preferences
    )
