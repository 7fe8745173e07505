"""Graph analytics jobs on the customer-film and actor co-star graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, zeroifnull

from matinee.operators import graph
from matinee.operators.joins import join_aggregated
from matinee.plans import facts
from matinee.plans.campaign import Campaign
from matinee.sources.scratch import materialize
from matinee.sources.tables import Sources

__all__ = ["film_walk_popularity", "costar_groups", "costar_distance"]

WALK_STEPS = 20
WALK_DAMPING = 0.85
STARS = 10


def film_walk_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Score films with PageRank on the bipartite graph of customers and the films they rented.

    Unlike a rental count, this gives little weight to accounts that rent everything.
    """
    viewed_df = facts.get_viewed_pairs(Campaign(Sources(spark, source)).rented())
    edges_df = materialize(viewed_df.toDF("member", "group"), "viewed")
    scores_df = graph.compute_pagerank(edges_df, steps=WALK_STEPS, damping=WALK_DAMPING)
    return scores_df.toDF("film_id", "customer_count", "score")


def costar_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group actors into connected components of the co-star graph, labelled by smallest actor id."""
    actors_df, edges_df = _build_actor_graph(Sources(spark, source))
    # Count each film once by assigning it to one actor; its whole cast is in the same component.
    representatives_df = edges_df.groupBy("group").agg(F.min("member").alias("member"))
    film_counts_df = representatives_df.groupBy("member").agg(count("*").alias("films"))
    membership_df = (
        actors_df.join(graph.connected_components(edges_df), "member", "left")
        .join(film_counts_df, "member", "left")
        .withColumn("component", coalesce("component", "member"))
    )
    membership_df = materialize(membership_df, "placed_actors")
    component_stats_df = membership_df.groupBy("component").agg(
        F.min("member").alias("group_id"),
        count("*").alias("group_actors"),
        zeroifnull(F.sum("films")).alias("group_films"),
    )
    return join_aggregated(membership_df, component_stats_df, "component").select(
        col("member").alias("actor_id"), "group_id", "group_actors", "group_films"
    )


def costar_distance(spark: SparkSession, source: str) -> DataFrame:
    """For each actor, find the nearest of the ten most credited actors and the hop count; null if unreachable."""
    actors_df, edges_df = _build_actor_graph(Sources(spark, source))
    top_actors_df = (
        edges_df.groupBy("member").count().orderBy(desc("count"), "member").limit(STARS)
    )
    distances_df = actors_df.join(
        graph.find_nearest_origins(edges_df, top_actors_df), "member", "left"
    )
    return distances_df.toDF("actor_id", "star_actor_id", "hops")


def _build_actor_graph(sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Return distinct actor vertices and actor-film edges, dropping edges to unknown actors or films."""
    actors_df = sources["actor"].selectExpr("actor_id AS member")
    edges_df = (
        sources["film_actor"]
        .selectExpr("actor_id AS member", "film_id AS group")
        .join(actors_df, "member", "left_semi")
        .join(sources["film"].selectExpr("film_id AS group"), "group", "left_semi")
    )
    return actors_df.distinct(), materialize(edges_df.distinct(), "credits")
