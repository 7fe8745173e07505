"""Additional recommendation jobs for customers, channels and datasets outside the main campaign."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    desc,
    desc_nulls_first,
    row_number,
    struct,
)

from matinee.jobs.audits import find_excluded_customers
from matinee.operators.allocation import allocate_by_priority
from matinee.operators.baskets import find_top_cooccurrences
from matinee.operators.joins import join_aggregated, star_join
from matinee.operators.ranking import top_n_per_group
from matinee.operators.recommend import recommend_unseen
from matinee.operators.reshape import prepend_literal_columns
from matinee.operators.skew import find_skewed_keys, aggregate_top_n, salt_skewed_keys
from matinee.plans import facts
from matinee.plans.campaign import Campaign
from matinee.plans.categories import (
    RECOMMENDATIONS,
    TOP_CATEGORIES,
    film_popularity_order,
)
from matinee.session import run_in_parallel
from matinee.sources.scratch import materialize
from matinee.sources.tables import Sources

__all__ = [
    "fallback_recommendations",
    "home_store_recommendations",
    "films_rented_together",
    "also_rented_recommendations",
    "stock_limited_offers",
    "retail_brand_recommendations",
]

PARTNER_FILMS = 5
MIN_SHARED_VISITS = 2


def fallback_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend the three most rented unseen films to each customer excluded from the campaign."""
    build = Campaign(Sources(spark, source))
    return recommend_unseen(
        find_excluded_customers(build).select("customer_id"),
        materialize(build.film_counts().drop("category_name").distinct(), "film_chart"),
        build.histories().select("customer_id", "film_id"),
        list_key=[],
        order=film_popularity_order(),
        rank_within=["customer_id"],
        limit=RECOMMENDATIONS,
    ).select("customer_id", "film_id", "title", "rental_count", "reco_rank")


def home_store_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend three unseen films in each customer's top category, stocked by their most used store."""
    sources = Sources(spark, source)
    build = Campaign(
        sources, kept={"copies": facts.copies(sources["inventory"], "store_id")}
    )
    rentals, film_categories = build.keep(build.rented, build.film_categories)

    stocked_films = (
        sources["inventory"].select("film_id", "store_id").dropna().distinct()
    )
    candidates = join_aggregated(stocked_films, build.film_counts(), "film_id")
    top_categories, candidates = run_in_parallel(
        spark, build.top_categories, partial(materialize, candidates, "shelves")
    )

    store_counts = facts.aggregate_facts(
        rentals.filter("store_id IS NOT NULL"),
        film_categories,
        ["customer_id", "store_id"],
    )
    home_stores = top_n_per_group(
        store_counts,
        ["customer_id"],
        [desc("rental_count"), "store_id"],
        1,
        "store_rank",
    )
    first_categories = top_categories.filter("category_rank = 1").withColumnRenamed(
        "rental_count", "max_skipped"
    )
    recommendations = recommend_unseen(
        materialize(
            first_categories.join(
                home_stores.select("customer_id", "store_id"), "customer_id"
            ),
            "home_shelves",
        ),
        candidates,
        facts.get_viewed_pairs(rentals),
        list_key=["store_id", "category_name"],
        order=film_popularity_order(),
        rank_within=["customer_id"],
        limit=RECOMMENDATIONS,
    )
    output_columns = [
        "customer_id",
        "store_id",
        "film_id",
        "title",
        "rental_count",
        "reco_rank",
    ]
    return recommendations.select(*output_columns).distinct()


def films_rented_together(spark: SparkSession, source: str) -> DataFrame:
    """Return the five films most often rented in the same visit as each film, with confidence and lift.

    A visit is the set of rentals with the same customer and rental timestamp.
    """
    return _find_co_rented_films(Campaign(Sources(spark, source)).rented())


def also_rented_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend three unseen films per customer, ranked by co-occurrence with their rental history."""
    build = Campaign(Sources(spark, source))
    (rentals,) = build.keep(build.rented)
    film_pairs = _find_co_rented_films(rentals).select(
        "film_id", "other_film_id", "pair_visits"
    )
    viewed = materialize(facts.get_viewed_pairs(rentals), "viewed")
    salted = salt_skewed_keys(
        viewed, find_skewed_keys(viewed, "customer_id"), "customer_id", by="film_id"
    )
    candidates = salted.join(
        materialize(film_pairs, "partner_films"), "film_id"
    ).selectExpr(
        "customer_id",
        "share",
        "other_film_id AS film_id",
        "pair_visits AS score",
        "false AS seen",
    )
    top_candidates = aggregate_top_n(
        candidates.unionByName(prepend_literal_columns(salted, score=0, seen=True)),
        "customer_id",
        "film_id",
        {"score": F.sum, "seen": bool_or},
        ["seen", desc("score"), "film_id"],
        RECOMMENDATIONS,
    )
    return (
        top_candidates.filter("NOT seen")
        .drop("seen")
        .withColumnRenamed("rank", "reco_rank")
    )


def _find_co_rented_films(rentals: DataFrame) -> DataFrame:
    visit_key = ["customer_id", "rental_date"]
    basket_items = (
        rentals.select(*visit_key, col("film_id").alias("item")).dropna().distinct()
    )
    pairs = find_top_cooccurrences(
        materialize(basket_items, "visits"),
        visit_key,
        min_shared=MIN_SHARED_VISITS,
        limit=PARTNER_FILMS,
    )
    return pairs.withColumnsRenamed(
        {"item": "film_id", "other_item": "other_film_id", "shared": "pair_visits"}
    )


def stock_limited_offers(spark: SparkSession, source: str) -> DataFrame:
    """Allocate one recommended film per customer without exceeding any film's stock.

    The most active customers take priority. Customers with no recommendation left in stock get a null film.
    """
    build = Campaign(Sources(spark, source))
    recommendations = build.category_recommendations().filter("customer_id IS NOT NULL")
    slots = recommendations.groupBy("customer_id", "film_id").agg(
        F.min(struct("category_rank", "reco_rank")).alias("slot")
    )
    preference_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("slot", "film_id")
    )
    ranked = slots.withColumn("wish_no", preference_rank).join(
        build.total_counts(), "customer_id"
    )
    stock = build.copies().groupBy("film_id").agg(count("*").alias("stock"))
    preferences = join_aggregated(ranked, stock, "film_id").selectExpr(
        "customer_id AS person",
        "total_rental_count AS priority",
        "film_id AS item",
        "wish_no",
        "stock",
    )
    return allocate_by_priority(preferences).toDF("customer_id", "film_id", "wish_no")


def retail_brand_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend three unpurchased parts for each of a retail customer's top two brands."""
    sources = Sources(spark, source)
    parts = sources["part"].filter("p_brand IS NOT NULL")
    purchases = star_join(
        sources["lineitem"].selectExpr(
            "l_orderkey AS o_orderkey", "l_partkey AS p_partkey"
        ),
        (sources["orders"].filter("o_custkey IS NOT NULL"), "o_orderkey"),
        (parts, "p_partkey"),
    )
    purchases = materialize(purchases.drop("o_orderkey", "p_name"), "purchases")

    brand_counts = purchases.groupBy("o_custkey", "p_brand").agg(
        count("*").alias("bought"), F.max("o_orderdate").alias("latest")
    )
    brand_order = [desc("bought"), desc_nulls_first("latest")]
    top_brands = top_n_per_group(
        brand_counts, ["o_custkey"], brand_order, TOP_CATEGORIES, "brand_rank"
    )
    popularity = purchases.groupBy("p_partkey").agg(count("*").alias("purchase_count"))
    return recommend_unseen(
        materialize(
            top_brands.selectExpr(
                "o_custkey", "p_brand", "brand_rank", "bought AS max_skipped"
            ),
            "brands",
        ),
        materialize(parts.join(popularity, "p_partkey"), "part_chart"),
        purchases.select("o_custkey", "p_partkey").distinct(),
        list_key=["p_brand"],
        order=[desc("purchase_count"), asc_nulls_last("p_name"), "p_partkey"],
        rank_within=["o_custkey", "brand_rank"],
        limit=RECOMMENDATIONS,
    ).select(
        "o_custkey",
        "p_brand",
        "brand_rank",
        "p_partkey",
        "p_name",
        "purchase_count",
        "reco_rank",
    )
