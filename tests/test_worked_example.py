"""Tests for question, profiling, audit and additional recommendation jobs on a dataset small enough to verify by hand.

film      A  B  C  D  E  F  G  H       customer   rented        recs by category    recs by actor
category  ---- Noir ---  Heist         1          A A A F       B C D, G            E
actor     1  1        1  2  2          2          B C D E G G   A, F
rentals   4  1  1  1  1  1  2  0       3          A (store 2)   B C D               E
                                       4          an unknown inventory_id
"""

from datetime import datetime
from decimal import Decimal

import pytest

from matinee.jobs import audits, campaign, profiling, questions, recommendations
from matinee.plans.dialects import TSQL
from tests.compare import rows
from tests.shop import Shop


def make_example_shop() -> Shop:
    shop = Shop()
    for actor_id, name in enumerate(["ANN-MAY ONE", "BOB TWO", "CY THREE"], start=1):
        shop.actor(actor_id, *name.split())
    categories = [["Noir"]] * 5 + [["Heist"]] * 2 + [[]]
    casts = [[1], [1], [], [], [1], [2], [2], []]
    for film_id, film in enumerate(zip("ABCDEFGH", categories, casts), start=1):
        shop.film(film_id, *film)
    shop.add("inventory", inventory_id=9, film_id=1, store_id=2)
    shop.add("inventory", inventory_id=10, film_id=4, store_id=2)
    for customer_id, inventory_ids in {
        1: [1, 1, 1, 6],
        2: [2, 3, 4, 5, 7, 7],
        3: [9],
        4: [99],
    }.items():
        shop.rent(customer_id, *inventory_ids)
    return shop


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return make_example_shop().write(tmp_path_factory.mktemp("worked"))


@pytest.fixture(scope="module")
def published(spark, source, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("published"))
    campaign.final_data_asset(spark, source, output)
    return output


# In Noir the customers have weights 2, 2 and 1, so their percentiles are 2/4, 0/4 (reported as 1) and 4/4.
EXPECTED_ANSWERS = {
    "most_recommended_title": [("B", 2)],
    "campaign_customers": [(1,)],
    "catalogue_coverage": [(88,)],
    "most_common_first_category": [("Noir", 3)],
    "fourth_first_category": [],
    "average_percentile": [(Decimal("50.33"),)],
    "best_percentiles": [(1, 1, 33), (50, 1, 67), (100, 1, 100)],
    "median_second_share": [((25 + 33) / 2,)],
    "favourite_actor_p80": [(pytest.approx(2.6),)],
    "average_films_watched": [(4,)],
    "most_common_category_pair": [("Noir and Heist", 1)],
    "most_watched_favourite": [("Ann-May One", 3 + 2 + 1)],
    "average_favourite_rentals": [(2,)],
    "most_common_mirrored_pair": [],
}


@pytest.mark.parametrize("name", EXPECTED_ANSWERS)
def test_question_returns_expected_answer_from_published_build(spark, published, name):
    assert rows(getattr(questions, name)(spark, published)) == EXPECTED_ANSWERS[name]


def test_question_accepts_dialect_and_rejects_mismatch_with_build(
    spark, source, published
):
    assert rows(questions.most_watched_favourite(spark, source, dialect=TSQL)) == [
        ("Ann-may One", 6)
    ]
    with pytest.raises(ValueError, match="built in the postgres dialect"):
        questions.most_watched_favourite(spark, published, dialect=TSQL)


EXPECTED_PROFILES = {
    "join_key_profile": [
        ("film_actor", "actor", "actor_id", 2, 3, 0, 1, 2, 3, 1),
        ("film_actor", "film", "film_id", 5, 8, 0, 3, 5, 1, 1),
        ("film_category", "category", "category_id", 2, 2, 0, 0, 2, 5, 1),
        ("film_category", "film", "film_id", 7, 8, 0, 1, 7, 1, 1),
        ("inventory", "film", "film_id", 8, 8, 0, 0, 8, 2, 1),
        ("rental", "inventory", "inventory_id", 9, 10, 1, 2, 8, 3, 1),
    ],
    "orphan_keys": [
        ("film_actor", "actor", "actor_id", 3, "right", 1),
        *(
            ("film_actor", "film", "film_id", film_id, "right", 1)
            for film_id in (3, 4, 8)
        ),
        ("film_category", "film", "film_id", 8, "right", 1),
        *(
            ("rental", "inventory", "inventory_id", inventory_id, "right", 1)
            for inventory_id in (8, 10)
        ),
        ("rental", "inventory", "inventory_id", 99, "left", 1),
    ],
    "rentals_per_copy_histogram": [(1, 7), (2, 1), (3, 1)],
    "copies_per_film_histogram": [
        (measure, *counts)
        for measure in ("copy_rows", "distinct_copies")
        for counts in [(1, 6), (2, 2)]
    ],
    "films_per_category_histogram": [
        (measure, film_count, 1)
        for measure in ("distinct_films", "film_rows")
        for film_count in (2, 5)
    ],
    "dimension_key_uniqueness": [
        (table, 1, key_count, 0)
        for table, key_count in {
            "actor": 3,
            "category": 2,
            "film": 8,
            "inventory": 10,
        }.items()
    ],
    "join_step_audit": [
        ("actor", 1, "inventory", 12, 1, 0, 11),
        ("actor", 2, "film", 11, 0, 0, 11),
        ("actor", 3, "film_actor", 11, 2, 0, 9),
        ("actor", 4, "actor", 9, 0, 0, 9),
        ("category", 1, "inventory", 12, 1, 0, 11),
        ("category", 2, "film", 11, 0, 0, 11),
        ("category", 3, "film_category", 11, 0, 0, 11),
        ("category", 4, "category", 11, 0, 0, 11),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_PROFILES)
def test_profile(spark, source, name):
    assert rows(getattr(profiling, name)(spark, source)) == EXPECTED_PROFILES[name]


def test_column_profile(spark, source):
    profile = {
        row[:2]: row[2:] for row in rows(profiling.source_column_profile(spark, source))
    }
    assert profile["rental", "customer_id"] == (12, 0, 4, 6)
    assert profile["rental", "return_date"] == (12, 12, 0, 0)
    assert profile["inventory", "store_id"] == (10, 0, 2, 8)


def test_campaign_dropouts_report_first_exclusion_reason(spark, source):
    assert rows(audits.campaign_dropouts(spark, source)) == [
        (2, "no_actor_recommendation", 6),
        (3, "no_second_category", 1),
        (4, "no_category", 1),
    ]


def test_dialects_differ_only_in_actor_name(spark, source):
    differences_df = audits.dialect_differences(spark, source).filter(
        "customers_differing > 0"
    )
    assert rows(differences_df) == [("actor", 1, 1), ("insights_actor", 1, 1)]


def test_backtest_counts_holdout_rentals_of_recommended_films(spark, tmp_path):
    shop = make_example_shop()
    holdout_date = datetime(2024, 10, 1)
    shop.rent(1, 2, 2, at=holdout_date)
    shop.rent(3, 5, 7, at=holdout_date)
    assert rows(audits.recommendation_backtest(spark, shop.write(tmp_path))) == [
        ("actor", 1, 2, 1, 1 / 2),
        ("cat_1", 1, 3, 1, 1 / 3),
        ("cat_1", 2, 2, 0, 0),
        ("cat_1", 3, 2, 0, 0),
        ("cat_2", 1, 2, 0, 0),
    ]


def titles_in_rank_order(recommendations_df) -> dict[int, str]:
    ranked = rows(recommendations_df.select("customer_id", "reco_rank", "title"))
    return {
        customer_id: "".join(title for cid, _, title in ranked if cid == customer_id)
        for customer_id, *_ in ranked
    }


def test_excluded_customers_fall_back_to_most_popular_films(spark, source):
    recommendations_df = recommendations.fallback_recommendations(spark, source)
    assert titles_in_rank_order(recommendations_df) == {2: "AF", 3: "GBC", 4: "AGB"}


def test_recommends_only_films_stocked_at_home_store(spark, source):
    recommendations_df = recommendations.home_store_recommendations(spark, source)
    assert titles_in_rank_order(recommendations_df) == {1: "BCD", 2: "A", 3: "D"}


def test_unpurchased_parts_are_ranked_by_purchase_count_then_name(spark, tmp_path):
    shop = Shop()
    for part_key, (name, brand) in enumerate(
        [("b", "X"), (None, "X"), ("a", "X"), ("c", "Y")], start=1
    ):
        shop.add("part", p_partkey=part_key, p_name=name, p_brand=brand)
    for customer_key, part_keys in {1: [1, 1, 4], 2: [2, 3]}.items():
        shop.add("orders", o_orderkey=customer_key, o_custkey=customer_key)
        for part_key in part_keys:
            shop.add("lineitem", l_orderkey=customer_key, l_partkey=part_key)
    assert rows(
        recommendations.retail_brand_recommendations(spark, shop.write(tmp_path))
    ) == [
        (1, "X", 1, 2, None, 1, 2),
        (1, "X", 1, 3, "a", 1, 1),
        (2, "X", 1, 1, "b", 2, 1),
    ]
