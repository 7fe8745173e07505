"""Tests for packing film links into primitive arrays to reduce shuffle size."""

from matinee.operators.skew import find_skewed_keys
from matinee.plans import actors, facts
from matinee.plans.dialects import POSTGRES
from tests.compare import rows


def test_cast_shuffle_size_is_close_to_actor_id_size(spark, shuffled_bytes):
    links_sql = "transform(sequence(1L, 50L), actor -> struct(actor + id % 10 AS actor_id, 1L AS facts_each)) AS links"
    df = spark.range(1000).selectExpr(
        "id % 10 customer_id", "id film_id", "id rental_date", "1L weight", links_sql
    )
    skewed_keys_df = find_skewed_keys(df, "customer_id").limit(0)
    top_actors_df = actors.get_top_actors_from_links(
        df, skewed_keys_df, POSTGRES, 50_000
    )
    assert shuffled_bytes(top_actors_df) < 50_000 * 16
    assert rows(top_actors_df.groupBy("rental_count").count()) == [(100, 500)]


def test_pack_unpack_round_trip_preserves_links(spark):
    casts = [None, [], [(7, 1), (8, 1)], [(7, 1), (8, 4)]]
    films_df = spark.createDataFrame(
        enumerate(casts),
        "id int, links array<struct<actor_id: long, facts_each: long>>",
    )
    unpacked_df = facts.unpack_links(
        facts.pack_links(films_df, links="actor_id"), links="actor_id"
    )
    assert rows(unpacked_df) == rows(films_df)
