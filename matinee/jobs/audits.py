"""Campaign audit jobs: excluded customers, dialect differences and recommendation backtesting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, concat, count, expr, lit, when

from matinee.operators.merge import compare_columns
from matinee.operators.reshape import prepend_literal_columns, union_all
from matinee.plans import facts
from matinee.plans.campaign import Campaign, build_both_dialects
from matinee.plans.history import DEFAULT_CUTOFF, snapshot_as_of, filter_from_cutoff
from matinee.session import run_in_parallel
from matinee.sources.tables import Sources

__all__ = ["campaign_dropouts", "dialect_differences", "recommendation_backtest"]


def campaign_dropouts(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer excluded from the campaign, with their first missing email component."""
    return find_excluded_customers(Campaign(Sources(spark, source)))


def find_excluded_customers(build: Campaign) -> DataFrame:
    """Return the customers excluded from `build` without computing the final campaign table."""
    actor_recommendations_df = build.actor_recommendations()
    stages_by_reason = {
        "no_category": build.top_categories(),
        "no_second_category": build.top_categories().filter("category_rank = 2"),
        "no_actor": build.top_actor_counts(),
        "no_category_recommendation": build.category_recommendations(),
        "no_actor_recommendation": actor_recommendations_df,
    }
    customer_stages_df = union_all(
        prepend_literal_columns(df.select("customer_id"), part=index)
        for index, df in enumerate(
            [build.sources["rental"], *stages_by_reason.values()]
        )
    )
    reason_exprs = [
        when(~bool_or(col("part") == index), reason)
        for index, reason in enumerate(stages_by_reason, start=1)
    ]
    return (
        customer_stages_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            coalesce(*reason_exprs).alias("reason"),
            expr("count_if(part = 0)").alias("rental_rows"),
        )
        .filter("reason IS NOT NULL")
    )


def dialect_differences(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers whose values differ between the two dialects, per campaign column."""
    postgres_build, tsql_build = build_both_dialects(Sources(spark, source))
    campaign_dfs = run_in_parallel(
        spark, postgres_build.final_data_asset, tsql_build.final_data_asset
    )
    return compare_columns(*campaign_dfs, "customer_id").selectExpr(
        "column_name",
        "keys_compared AS customers_compared",
        "keys_differing AS customers_differing",
    )


def recommendation_backtest(
    spark: SparkSession, source: str, *, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the campaign as of `cutoff` and compute each email slot's hit rate on later rentals."""
    sources = Sources(spark, source)
    snapshot_build = Campaign(snapshot_as_of(sources, cutoff))
    section = coalesce(concat(lit("cat_"), "category_rank"), lit("actor"))
    recommendations_df = (
        snapshot_build.offers()
        .withColumn("section", section)
        .drop("category_rank")
        .distinct()
    )

    holdout_df = facts.join_rentals_to_films(
        filter_from_cutoff(sources["rental"], cutoff), snapshot_build.copies()
    )
    viewed_df = prepend_literal_columns(facts.get_viewed_pairs(holdout_df), hit=True)
    return (
        recommendations_df.join(viewed_df, ["customer_id", "film_id"], "left")
        .groupBy("section", "reco_rank")
        .agg(count("*").alias("recommended"), count("hit").alias("hits"))
        .withColumn("hit_rate", expr("hits / recommended"))
    )
