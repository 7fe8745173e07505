"""Collaborative filtering on rental history, for personalized and "because you watched" recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    posexplode,
    zeroifnull,
)

from matinee.operators.factors import dot, factorize
from matinee.operators.neighbours import find_nearest_neighbours
from matinee.operators.ranking import top_n_per_group
from matinee.operators.recommend import recommend_unseen
from matinee.operators.reshape import prepend_literal_columns, union_all
from matinee.plans import facts
from matinee.plans.campaign import Campaign
from matinee.plans.history import (
    DEFAULT_CUTOFF,
    filter_before_cutoff,
    filter_from_cutoff,
)
from matinee.session import estimate_num_partitions
from matinee.sources.scratch import materialize
from matinee.sources.store import Store
from matinee.sources.tables import Sources

__all__ = ["learned_recommendations", "learned_similar_films"]

LIST_LENGTH = 10
# Fetch extra candidates: a film that scores well on several factors can rank high without topping any.
CHART_DEPTH = 3 * LIST_LENGTH
# The popularity ranking is treated as an extra factor with this index.
POPULARITY = -1

SIMILAR_FILMS = 5
MIN_CUSTOMERS = 10


def learned_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on the rentals before `cutoff` and recommend ten unseen films per customer.

    A film's score is the dot product of the customer and film factors plus the share of all
    customers who rented it, which dominates when a customer has little history. Publishes the
    model as `customer_factors` and `film_factors`, the recommendations, and their evaluation
    against a popularity baseline on the rentals from `cutoff` onwards.
    """
    rentals = Campaign(Sources(spark, source)).rented()
    store = Store(spark, output)
    viewed = materialize(
        facts.get_viewed_pairs(filter_before_cutoff(rentals, cutoff)), "viewed"
    )
    customers, films = _train(viewed, nonnegative=True)
    customers, films = store.publish(customer_factors=customers, film_factors=films)

    candidates = materialize(
        _generate_candidates(viewed, customers, films), "shortlists"
    )
    scored = _score_candidates(candidates, customers, films)
    top_films = top_n_per_group(
        scored, ["customer_id"], [desc("score"), "film_id"], LIST_LENGTH, "reco_rank"
    )
    recommendations = store["learned_recommendations"].replace(
        top_films.select("customer_id", "reco_rank", "film_id", "score")
    )

    baseline = candidates.filter(
        (col("factor") == POPULARITY) & (col("reco_rank") <= LIST_LENGTH)
    )
    methods = {"model": recommendations, "baseline": baseline}
    by_method = union_all(
        prepend_literal_columns(df.select(*viewed.columns), method=name)
        for name, df in methods.items()
    )
    holdout = facts.get_viewed_pairs(filter_from_cutoff(rentals, cutoff))
    store["recommendation_quality"].replace(_count_hits(by_method, holdout))
    return recommendations


def _train(viewed: DataFrame, *, nonnegative: bool) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the customer and film `factors`, with each film's customer count as `audience`."""
    customers, films = factorize(
        viewed.toDF("member", "group"), nonnegative=nonnegative
    )
    audience_sizes = viewed.groupBy("film_id").agg(count("*").alias("audience"))
    films = films.withColumnRenamed("group", "film_id").join(audience_sizes, "film_id")
    return customers.withColumnRenamed("member", "customer_id"), films


def _generate_candidates(
    viewed: DataFrame, customers: DataFrame, films: DataFrame
) -> DataFrame:
    """Generate candidate films for each customer, to avoid scoring the whole catalogue.

    Factors are non-negative, so each defines its own film ranking. A customer gets the top
    unseen films for each of their positive factors and from the popularity ranking, which covers
    every film and so guarantees a full list whenever enough unseen films remain.
    """
    popularity = prepend_literal_columns(
        films.selectExpr("film_id", "audience AS strength"), factor=POPULARITY
    )
    exploded_factors = posexplode("factors").alias("factor", "strength")
    film_weights = (
        films.select("film_id", exploded_factors)
        .filter("strength > 0")
        .unionByName(popularity)
    )
    active_factors = (
        customers.select("customer_id", exploded_factors)
        .filter("strength > 0")
        .drop("strength")
    )
    return recommend_unseen(
        active_factors.unionByName(
            prepend_literal_columns(customers.select("customer_id"), factor=POPULARITY)
        ),
        materialize(film_weights, "taste_charts"),
        viewed,
        list_key=["factor"],
        order=[desc("strength"), "film_id"],
        rank_within=["customer_id", "factor"],
        limit=CHART_DEPTH,
    ).select("customer_id", "film_id", "factor", "reco_rank")


def _score_candidates(
    candidates: DataFrame, customers: DataFrame, films: DataFrame
) -> DataFrame:
    """Compute the `score` of each candidate (customer, film) pair.

    Candidates come from the top of a few rankings. Materialized separately from the catalogue, those
    films are few enough for Spark to broadcast, which avoids shuffling a vector with each pair.
    """
    candidate_films = films.join(
        candidates.select("film_id").distinct(), "film_id", "left_semi"
    )
    candidate_films = materialize(
        candidate_films.withColumnRenamed("factors", "appeal"), "listed_films"
    )
    score = dot("factors", "appeal") + col("audience") / customers.count()
    return (
        candidates.select("customer_id", "film_id")
        .repartition(
            estimate_num_partitions(films.sparkSession, candidates.count()),
            "customer_id",
        )
        .distinct()
        .join(candidate_films, "film_id")
        .join(customers, "customer_id")
        .select("customer_id", "film_id", score.alias("score"))
    )


def _count_hits(recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count, per method, how many customers in the holdout set rented a recommended film."""
    return (
        recommendations.join(
            holdout.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        .join(prepend_literal_columns(holdout, hit=True), holdout.columns, "left")
        .groupBy("method")
        .agg(
            count_distinct("customer_id").alias("customers"),
            expr("count(DISTINCT if(hit, customer_id, NULL))").alias("hits"),
            count_distinct("film_id").alias("distinct_films"),
        )
    )


def learned_similar_films(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the five nearest neighbours by latent factors for each film with ten or more customers.

    Categories are not used in training; the published quality metric is how often neighbours share one.
    """
    sources = Sources(spark, source)
    store = Store(spark, output)
    viewed = materialize(facts.get_viewed_pairs(Campaign(sources).rented()), "viewed")
    _, films = _train(viewed, nonnegative=False)
    eligible = films.filter(col("audience") >= MIN_CUSTOMERS).selectExpr(
        "film_id AS item", "factors"
    )
    neighbours = find_nearest_neighbours(eligible, SIMILAR_FILMS)
    pairs = store["similar_films"].replace(
        neighbours.withColumnsRenamed(
            {"item": "film_id", "other_item": "other_film_id"}
        )
    )
    store["similar_films_quality"].replace(
        _category_agreement(pairs, sources["film_category"])
    )
    return pairs


def _category_agreement(pairs: DataFrame, film_category: DataFrame) -> DataFrame:
    """Return the number of pairs and the fraction whose films have a category in common."""
    categories = film_category.select("film_id", "category_id").distinct()
    other_categories = categories.selectExpr(
        "film_id AS other_film_id", "category_id", "1 AS common"
    )
    return (
        pairs.join(categories, "film_id", "left")
        .join(other_categories, ["other_film_id", "category_id"], "left")
        .groupBy("film_id", "other_film_id")
        .agg(zeroifnull(F.max("common")).alias("common"))
        .agg(count("*").alias("pairs"), avg("common").alias("common_category_share"))
    )
