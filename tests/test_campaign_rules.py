"""Tests for the campaign's tie, null, rounding and wording rules, using hand-computed cases."""

from datetime import timedelta

import pytest

from matinee.plans import categories, questions
from matinee.plans.campaign import Campaign
from matinee.plans.dialects import POSTGRES, TSQL
from matinee.sources.tables import Sources
from tests.compare import rows
from tests.shop import NOON, Shop

EARLIER = NOON - timedelta(days=1)
REGULAR, TIED, ONE_CATEGORY, UNDATED, TWIN_FAN = range(1, 6)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    shop = Shop()
    shop.actor(1, "MARY ANN", "O'DAY-LEE")
    shop.actor(2, "TWIN", "STAR")
    shop.actor(3, "TWIN", "STAR")
    for film, title in enumerate(
        ["FOG", "HALF-LIGHT", "REMAKE", "REMAKE", "RAIN", "SMOKE"], start=10
    ):
        shop.film(film, title, ["Noir"], cast=[1])
    shop.film(20, "VAULT", ["Heist"])
    shop.film(21, "GETAWAY", ["Heist"])
    shop.film(30, "PRATFALL", ["Farce"], cast=[2, 3])
    shop.film(40, "UNSHELVED", cast=[2, 3])

    for film, rental_count in {
        10: 30,
        11: 20,
        12: 15,
        13: 15,
        14: 10,
        15: 5,
        21: 2,
        40: 1,
    }.items():
        shop.rent(None, *[film] * rental_count)
    shop.rent(REGULAR, 10, 10, 20)
    shop.rent(TIED, 10, 20)
    shop.rent(TIED, 30, at=EARLIER)
    shop.rent(ONE_CATEGORY, 10)
    shop.rent(UNDATED, 10)
    shop.rent(UNDATED, 20, at=None)
    shop.rent(TWIN_FAN, 30, 30, 20, 40)
    return shop.write(tmp_path_factory.mktemp("rules"))


@pytest.fixture(scope="module")
def build(spark, source) -> Campaign:
    return Campaign(Sources(spark, source), POSTGRES, brand="Reel {Deal}")


@pytest.fixture(scope="module")
def tsql_build(spark, source) -> Campaign:
    return Campaign(Sources(spark, source), TSQL)


def get_customer_rows(customer_id, df, *columns) -> list[tuple]:
    return rows(df.filter(df.customer_id.eqNullSafe(customer_id)).select(*columns))


def test_full_campaign_row_in_postgres(build):
    (row,) = get_customer_rows(REGULAR, build.final_data_asset(), "*")
    assert row[1:5] == ("Noir", "Half-Light", "Remake", "Rain")
    assert row[5:9] == ("Heist", "Getaway", None, None)
    assert row[9:13] == ("Mary Ann O'Day-Lee", "Smoke", None, None)
    assert row[13:] == (
        "You've watched 2 Noir films, that's -18 more than the Reel {Deal} average and puts you "
        "in the top 12% of Noir gurus!",
        "You've watched 1 Heist films making up 33% of your entire viewing history!",
        "You've watched 2 films featuring Mary Ann O'Day-Lee! Here are some other films Mary Ann "
        "stars in that might interest you!",
    )


def test_campaign_row_in_tsql(tsql_build):
    (row,) = tsql_build.final_data_asset().filter(f"customer_id = {REGULAR}").collect()
    assert (row.cat_1_reco_1, row.actor) == ("Half-light", "Mary ann O'day-lee")
    assert "the top 13% of" in row.insights_cat_1
    assert "other films Mary  stars in" in row.insights_actor


def test_tied_categories_share_rank_and_candidate_films(build):
    ranks = get_customer_rows(
        TIED, build.top_categories(), "category_rank", "category_name"
    )
    assert ranks == [(1, "Heist"), (1, "Noir"), (2, "Farce")]
    assert get_customer_rows(
        TIED, build.final_data_asset(), "cat_1", "cat_1_reco_1", "cat_2_reco_1"
    ) == [
        ("Heist", "Half-Light", None),
        ("Noir", "Half-Light", None),
    ]


def test_films_with_same_title_and_count_share_rank(build):
    top_category_recs = build.category_recommendations().filter("category_rank = 1")
    assert get_customer_rows(REGULAR, top_category_recs, "reco_rank", "film_id") == [
        (1, 11),
        (2, 12),
        (2, 13),
        (3, 14),
    ]


def test_null_rental_date_ranks_first_in_postgres_and_last_in_tsql(build, tsql_build):
    columns = "category_rank", "category_name"
    assert get_customer_rows(UNDATED, build.top_categories(), *columns) == [
        (1, "Heist"),
        (2, "Noir"),
    ]
    assert get_customer_rows(UNDATED, tsql_build.top_categories(), *columns) == [
        (1, "Noir"),
        (2, "Heist"),
    ]


def test_customers_with_incomplete_campaign_data_get_no_email(build):
    recipients = rows(build.final_data_asset().select("customer_id").distinct())
    assert recipients == [(REGULAR,), (TIED,), (UNDATED,), (TWIN_FAN,)]


def test_null_customer_has_no_exclusions_and_null_percentage(build):
    assert (10,) in get_customer_rows(None, build.category_recommendations(), "film_id")
    assert get_customer_rows(
        None, build.category_insights(), "category_rank", "total_percentage"
    ) == [(2, None)]


def test_same_name_actors_are_kept_and_only_tsql_duplicates_their_row(
    build, tsql_build
):
    assert get_customer_rows(
        TWIN_FAN, build.top_actor_counts(), "actor_id", "rental_count"
    ) == [(2, 3), (3, 3)]
    assert get_customer_rows(TWIN_FAN, build.final_data_asset(), "actor") == [
        ("Twin Star",)
    ]
    assert (
        get_customer_rows(TWIN_FAN, tsql_build.final_data_asset(), "actor")
        == [("Twin Star",)] * 2
    )


def test_watched_film_without_category_can_still_be_recommended(build):
    assert get_customer_rows(TWIN_FAN, build.actor_recommendations(), "film_id") == [
        (40,),
        (40,),
    ]


def test_cast_size_does_not_inflate_rental_count(build):
    rental_counts = (
        build.actor_film_counts()
        .filter("film_id = 30")
        .select("actor_id", "rental_count")
    )
    assert rows(rental_counts) == [(2, 3), (3, 3)]


def test_top_viewer_and_sole_viewer_are_in_top_one_percent(spark):
    counts = spark.createDataFrame(
        [(1, "Noir", 9, NOON), (2, "Noir", 2, NOON), (3, "Heist", 1, NOON)],
        "customer_id bigint, category_name string, rental_count bigint, recent_rental_date timestamp",
    )
    insights = categories.first_category_insights(
        categories.rank_categories(counts, POSTGRES), POSTGRES
    )
    assert rows(insights) == [
        (1, "Noir", 9, 4, 1),
        (2, "Noir", 2, -3, 100),
        (3, "Heist", 1, 0, 1),
    ]


def build_from_stored_tables(spark, **tables) -> Campaign:
    stored_tables = {
        name: spark.createDataFrame(*table) for name, table in tables.items()
    }
    return Campaign(Sources(spark, "unused"), kept=stored_tables)


@pytest.mark.parametrize(
    "audiences, fourth",
    [([5, 4, 3, 2, 2], [("3", 2), ("4", 2)]), ([5, 4, 3, 3, 2], [])],
)
def test_ties_around_fourth_place(spark, audiences, fourth):
    top_rows = [
        (n, str(name), 1) for name, size in enumerate(audiences) for n in range(size)
    ]
    build = build_from_stored_tables(
        spark,
        top_categories=(top_rows, ["customer_id", "category_name", "category_rank"]),
    )
    assert rows(questions.fourth_first_category(build)) == fourth


def test_mirrored_pair_requires_both_orderings(spark):
    pairs = [("C", "D")] * 5 + [("B", "A")] * 2 + [("A", "B")]
    build = build_from_stored_tables(
        spark, final_data_asset=(pairs, ["cat_1", "cat_2"])
    )
    assert rows(questions.most_common_category_pair(build)) == [("C and D", 5)]
    assert rows(questions.most_common_mirrored_pair(build)) == [
        ("A and B | B and A", 3)
    ]
