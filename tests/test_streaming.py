"""Tests for streaming jobs with late-arriving data, mid-batch crashes and restarts."""

import random

import pytest

from matinee.sources.store import Store
from matinee.streaming import insights, insights_sql, intake, intake_sql
from matinee.streaming.feed import Feed
from tests.compare import assert_matches_sql, rows
from tests.shop import Shop, make_dirty_shop, write_rows

STREAMS = [
    (insights.stream_top_categories, "live_top_categories", insights_sql),
    (insights.stream_favourite_actors, "live_favourite_actors", insights_sql),
    (
        insights.stream_category_recommendations,
        "live_category_recommendations",
        insights_sql,
    ),
    (insights.stream_weekly_top_films, "weekly_top_films", insights_sql),
    (insights.stream_campaign_conversions, "conversions", insights_sql),
    (intake.stream_rental_upsert, "live_rentals_without_id", intake_sql),
    (intake.stream_key_check, "suspect_rentals", intake_sql),
]


@pytest.mark.parametrize(
    "job, crashing_table, sql", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, untidy, tmp_path, output, stop_before_commit, job, crashing_table, sql
):
    rentals = make_dirty_shop().rows["rental"]
    landing_dir = tmp_path / "landing"
    random.Random(9).shuffle(rentals)
    feed = Feed(str(landing_dir), files_per_batch=1)

    write_rows("rental", rentals[:300], landing_dir / "first.parquet")
    write_rows("rental", rentals[300:-40], landing_dir / "second.parquet")
    with stop_before_commit(crashing_table, version=2):
        job(spark, untidy, output, feed=feed)
    write_rows("rental", rentals[-40:], landing_dir / "third.parquet")
    assert_matches_sql(
        job(spark, untidy, output, feed=feed),
        untidy,
        getattr(sql, job.__name__.upper()),
    )

    store = Store(spark, output)
    if job is intake.stream_rental_upsert:
        assert_matches_sql(
            store[crashing_table].read(), untidy, "FROM rental WHERE rental_id IS NULL"
        )
    if job is intake.stream_key_check:
        routed_df = (
            store["clean_rentals"]
            .read()
            .union(store[crashing_table].read().drop("status"))
        )
        assert_matches_sql(routed_df, untidy, "FROM rental")


@pytest.fixture
def after_renting(spark, tmp_path, output):
    """Return a helper that adds rentals for one customer and reruns a streaming job."""
    shop, landing_dir = Shop(), tmp_path / "landing"
    for film_id, category in enumerate(["Noir", "Heist", "Farce", "Noir"], start=1):
        shop.film(film_id, categories=[category])
    source = shop.write(tmp_path / "source")
    landing_dir.mkdir()

    def rent_and_run(job, customer_id: int, *inventory_ids: int) -> list[tuple]:
        offset = len(shop.rows["rental"])
        shop.rent(customer_id, *inventory_ids)
        if inventory_ids:
            write_rows(
                "rental",
                shop.rows["rental"][offset:],
                landing_dir / f"{offset}.parquet",
            )
        return rows(job(spark, source, output, feed=Feed(str(landing_dir))))

    return rent_and_run


def test_unchanged_category_is_reranked_when_top_categories_tie(after_renting):
    def rent_and_get_ranks(*inventory_ids: int) -> dict:
        return {
            row[1]: row[-1]
            for row in after_renting(insights.stream_top_categories, 7, *inventory_ids)
        }

    assert rent_and_get_ranks() == {}
    assert rent_and_get_ranks(1, 1, 1, 2, 2, 3) == {"Noir": 1, "Heist": 2}
    assert rent_and_get_ranks(2) == {"Noir": 1, "Heist": 1, "Farce": 2}
    assert rent_and_get_ranks(2) == {"Heist": 1, "Noir": 2}


def test_film_is_recommended_after_others_rent_it_and_removed_once_watched(
    after_renting,
):
    def rent_and_get_recommendations(
        customer_id: int, *inventory_ids: int
    ) -> list[tuple]:
        recommendations = after_renting(
            insights.stream_category_recommendations, customer_id, *inventory_ids
        )
        return [(row[0], row[3]) for row in recommendations]

    assert rent_and_get_recommendations(7, 1) == []
    assert rent_and_get_recommendations(8, 4) == [(7, 4), (8, 1)]
    assert rent_and_get_recommendations(7, 4) == [(8, 1)]


def test_repeat_rentals_are_counted_without_rewriting_existing_viewings(
    spark, after_renting, output
):
    after_renting(insights.stream_category_recommendations, 8, 4)
    after_renting(insights.stream_category_recommendations, 8, 4, 4)
    recommendations = after_renting(insights.stream_category_recommendations, 7, 1)
    assert [(row[0], row[5]) for row in recommendations] == [(7, 3), (8, 1)]
    viewings_df = (
        Store(spark, output)["live_viewings"]
        .read()
        .select("customer_id", "film_id", "weight")
    )
    assert rows(viewings_df) == [(7, 1, 1), (8, 4, 1), (8, 4, 2)]


def test_history_replay_is_idempotent(spark, untidy, output):
    for _ in range(2):
        current_df = intake.stream_rental_upsert(spark, untidy, output)
        assert_matches_sql(current_df, untidy, intake_sql.STREAM_RENTAL_UPSERT)


def test_favourite_actors_state_has_no_per_actor_rows(spark, after_renting, output):
    after_renting(insights.stream_favourite_actors, 7, 1, 1, 2)
    store = Store(spark, output)
    (state_df,) = (
        store[name].read()
        for name in store.location.names()
        if name != "live_favourite_actors"
    )
    assert "actor_id" not in state_df.columns and state_df.count() == 2


def test_resuming_favourite_actors_without_viewing_state_raises(spark, untidy, output):
    Store(spark, output)["live_favourite_actors"].replace(spark.range(1))
    with pytest.raises(ValueError, match="replay into a new output"):
        insights.stream_favourite_actors(spark, untidy, output)
