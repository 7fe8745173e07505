"""Favourite actor per customer and actor-based film recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, least, zeroifnull

from matinee.operators.bloom import might_contain
from matinee.operators.joins import join_aggregated
from matinee.operators.ranking import top_n_per_group
from matinee.operators.recommend import recommend_unseen
from matinee.operators.skew import aggregate_top_n, salt_skewed_keys
from matinee.plans.categories import RECOMMENDATIONS, film_popularity_order
from matinee.plans.dialects import Dialect
from matinee.plans.facts import (
    FACT_AGGREGATIONS,
    explode_links_to_facts,
    build_linked_facts,
    pack_links,
    filter_rentals_by_interests,
    unpack_links,
)
from matinee.sources.scratch import materialize


def get_top_actors(
    viewings: DataFrame,
    skewed_customers: DataFrame,
    credits: DataFrame,
    dialect: Dialect,
    fact_count: float,
) -> DataFrame:
    """Return each customer's top actors by fact count, then latest rental. `fact_count` may be a rough estimate."""
    facts = build_linked_facts(
        salt_skewed_keys(viewings, skewed_customers, "customer_id", by="film_id"),
        credits,
    )
    return aggregate_top_n(
        facts,
        "customer_id",
        "actor_id",
        FACT_AGGREGATIONS,
        dialect.most_rented_first(),
        1,
        fact_count,
    )


def get_top_actors_from_links(
    rows: DataFrame, skewed_customers: DataFrame, dialect: Dialect, fact_count: float
) -> DataFrame:
    """Like `get_top_actors`, but read the cast from a `links` array so each row is shuffled once, not per actor."""

    def expand_links(shuffled: DataFrame) -> DataFrame:
        return explode_links_to_facts(unpack_links(shuffled, links="actor_id"))

    salted = salt_skewed_keys(
        pack_links(rows, links="actor_id"),
        skewed_customers,
        "customer_id",
        by="film_id",
    )
    order = dialect.most_rented_first()
    return aggregate_top_n(
        salted,
        "customer_id",
        "actor_id",
        FACT_AGGREGATIONS,
        order,
        1,
        fact_count,
        expand_links,
    )


def estimate_mean_cast_size(credits: DataFrame) -> float:
    """Estimate the mean number of actors per credited film."""
    return credits.agg(
        expr("count(*) / greatest(approx_count_distinct(film_id), 1)")
    ).first()[0]


def favourite_actors(top_actors: DataFrame, actor_names: DataFrame) -> DataFrame:
    """Break ties among each customer's top actors by ascending name, keeping all actors that share that name.

    Joining names only to the top actors keeps string columns out of the build's largest shuffle.
    """
    with_names = top_actors.join(actor_names, "actor_id")
    return top_n_per_group(
        with_names, ["customer_id"], ["first_name", "last_name"], 1, "name_rank"
    ).select(
        "customer_id",
        "actor_id",
        "first_name",
        "last_name",
        "rental_count",
        "recent_rental_date",
    )


def actor_film_counts(
    popularity: DataFrame, credits: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return each actor's rented films with their `popularity` counts, which are independent of cast size."""
    films = titles.join(popularity, "film_id")
    return join_aggregated(credits, films, "film_id").select(
        "film_id", "actor_id", "title", "rental_count"
    )


def filter_rentals_by_favourites(
    rentals: DataFrame, favourites: DataFrame
) -> DataFrame:
    """Filter linked rentals to those that may feature one of the customer's materialized `favourites`.

    No other rental can exclude a film by that actor. Rentals without an embedded cast are always
    kept, and the result may contain duplicates.
    """
    return filter_rentals_by_interests(rentals, "credits", favourites)


def recommend_by_actor(
    favourites: DataFrame,
    films: DataFrame,
    seen: DataFrame,
    recommended: DataFrame,
    skewed_customers: DataFrame | None = None,
    excluded_count: int | None = None,
) -> DataFrame:
    """Recommend the favourite actor's most rented films, excluding those `seen` or already `recommended`."""
    films = films.filter(might_contain(favourites, "actor_id"))
    recommended = recommended.select("customer_id", "film_id")
    counts_by_customer = recommended.groupBy("customer_id").agg(
        count("*").alias("offers")
    )
    recommended_films = materialize(
        recommended.select("film_id").distinct(), "offered_films"
    )
    counts_by_actor = (
        films.join(recommended_films, "film_id", "left_semi")
        .groupBy("actor_id")
        .agg(count("*").alias("on_offer"))
    )
    max_overlap = least(zeroifnull("offers"), zeroifnull("on_offer"))
    interests = join_aggregated(
        favourites.join(counts_by_customer, "customer_id", "left"),
        counts_by_actor,
        "actor_id",
        "left",
    ).select(
        "customer_id",
        "actor_id",
        "first_name",
        "last_name",
        col("rental_count").alias("actor_rentals"),
        (col("rental_count") + max_overlap).alias("max_skipped"),
    )
    return recommend_unseen(
        materialize(interests, "interests"),
        films,
        seen.unionByName(recommended),
        list_key=["actor_id"],
        order=film_popularity_order(),
        rank_within=["customer_id"],
        limit=RECOMMENDATIONS,
        large=skewed_customers,
        excluded_count=excluded_count,
    ).select(
        "customer_id",
        "first_name",
        "last_name",
        col("actor_rentals").alias("rental_count"),
        "title",
        "film_id",
        "actor_id",
        "reco_rank",
    )
