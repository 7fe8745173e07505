"""Individual campaign stages exposed as queries, so analysts can inspect intermediate results.

All counts are fact row counts, as defined in `matinee.plans.facts`. Rentals with a null customer id
are grouped under a single unknown customer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from matinee.functions.text import fill_template
from matinee.plans import categories, wording
from matinee.plans.campaign import Campaign
from matinee.plans.dialects import POSTGRES, TSQL, Dialect
from matinee.sources.tables import Sources

__all__ = [
    "complete_joint_dataset",
    "category_counts",
    "total_counts",
    "top_categories",
    "average_category_count",
    "top_category_percentile",
    "first_category_insights",
    "second_category_insights",
    "film_counts",
    "category_film_exclusions",
    "actor_joint_dataset",
    "actor_film_counts",
    "actor_film_exclusions",
    "display_titles",
    "recommendation_titles",
    "insight_category_sentences",
    "insight_top_actor",
    "wide_category_recos",
    "wide_actor_recos",
    "campaign_preview",
]

PREVIEW_ROWS = 5


def complete_joint_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per rental and film category, with the film's title."""
    return _build_campaign(spark, source).complete_joint_dataset()


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the rental count and latest rental date per customer and category."""
    return _build_campaign(spark, source).category_counts()


def total_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's rental count summed over all categories."""
    return categories.total_counts(_build_campaign(spark, source).category_counts())


def top_categories(
    spark: SparkSession, source: str, *, dialect: Dialect = POSTGRES
) -> DataFrame:
    """Return each customer's two most rented categories, including ties on count and latest date."""
    return categories.top_categories(
        _build_campaign(spark, source, dialect).category_ranks()
    )


def average_category_count(spark: SparkSession, source: str) -> DataFrame:
    """Return the average rental count among each category's customers, rounded down."""
    return _build_campaign(spark, source).average_category_count()


def top_category_percentile(
    spark: SparkSession, source: str, *, dialect: Dialect = POSTGRES
) -> DataFrame:
    """Return each customer's percentile (top N%) among the viewers of their top category."""
    return _build_campaign(spark, source, dialect).top_category_percentile()


def first_category_insights(
    spark: SparkSession, source: str, *, dialect: Dialect = POSTGRES
) -> DataFrame:
    """Return each customer's percentile and difference from the average in their top category."""
    return _build_campaign(spark, source, dialect).first_category_insights()


def second_category_insights(
    spark: SparkSession, source: str, *, dialect: Dialect = POSTGRES
) -> DataFrame:
    """Return the share of each customer's rentals in their second-ranked category."""
    return categories.second_category_insights(
        _build_campaign(spark, source, dialect).category_ranks()
    )


def film_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each rented film's rental count, with one row per film and category."""
    return _build_campaign(spark, source).film_counts()


def category_film_exclusions(spark: SparkSession, source: str) -> DataFrame:
    """Return the categorised films each customer has seen, which are excluded from recommendations."""
    return _build_campaign(spark, source).category_film_exclusions()


def actor_joint_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per rental and actor, with the film's title."""
    return _build_campaign(spark, source).actor_joint_dataset()


def actor_film_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each actor's rented films with their distinct rental counts."""
    return _build_campaign(spark, source).actor_film_counts()


def actor_film_exclusions(
    spark: SparkSession, source: str, *, dialect: Dialect = POSTGRES
) -> DataFrame:
    """Return the films excluded from actor recommendations: those seen or recommended by category."""
    return _build_campaign(spark, source, dialect).actor_film_exclusions()


def display_titles(spark: SparkSession, source: str) -> DataFrame:
    """Return every catalogue title formatted for the email, in both dialects."""
    return _with_display_titles(_build_campaign(spark, source).titles())


def recommendation_titles(spark: SparkSession, source: str) -> DataFrame:
    """Return every recommendation with its email slot and display title, including ties the email omits."""
    build = _build_campaign(spark, source)
    by_actor = build.actor_recommendations().withColumn(
        "slot", fill_template(wording.ACTOR_SLOT_TEMPLATE)
    )
    by_category = build.category_recommendations().withColumn(
        "slot", fill_template(wording.CATEGORY_SLOT_TEMPLATE)
    )
    output_columns = ["customer_id", "slot", "film_id", "title"]
    return _with_display_titles(
        by_category.select(*output_columns)
        .union(by_actor.select(*output_columns))
        .distinct()
    )


def insight_category_sentences(
    spark: SparkSession,
    source: str,
    *,
    dialect: Dialect = POSTGRES,
    brand: str = wording.DEFAULT_BRAND,
) -> DataFrame:
    """Render the email sentences for each customer's top two categories."""
    sentence = when(
        col("category_rank") == 1, wording.render_first_category_sentence(brand)
    )
    sentence = sentence.otherwise(wording.render_second_category_sentence())
    insights = _build_campaign(spark, source, dialect).category_insights()
    return insights.select(
        "customer_id", "category_name", "category_rank", sentence.alias("insight")
    )


def insight_top_actor(spark: SparkSession, source: str) -> DataFrame:
    """Render the display name and email sentence for each customer's top actor, in both dialects."""
    return (
        _build_campaign(spark, source)
        .top_actor_counts()
        .withColumns(
            {
                "actor_name": wording.actor_name(POSTGRES),
                "insight": wording.render_actor_sentence(POSTGRES),
                "actor_name_tsql": wording.actor_name(TSQL),
                "insight_tsql": wording.render_actor_sentence(TSQL),
            }
        )
        .drop("rental_count")
    )


def wide_category_recos(
    spark: SparkSession, source: str, *, dialect: Dialect = POSTGRES
) -> DataFrame:
    """Pivot each customer's category recommendations into the email's six title slots."""
    return wording.category_slots(
        _build_campaign(spark, source, dialect).category_recommendations(), dialect
    )


def wide_actor_recos(
    spark: SparkSession, source: str, *, dialect: Dialect = POSTGRES
) -> DataFrame:
    """Pivot each customer's actor recommendations into the email's three title slots."""
    return wording.actor_slots(
        _build_campaign(spark, source, dialect).actor_recommendations(), dialect
    )


def campaign_preview(
    spark: SparkSession, source: str, *, dialect: Dialect = TSQL
) -> DataFrame:
    """Return the campaign's first five actor sentences for review before sending."""
    output_columns = ["customer_id", "insights_actor"]
    campaign = _build_campaign(spark, source, dialect).final_data_asset()
    return campaign.select(*output_columns).orderBy(*output_columns).limit(PREVIEW_ROWS)


def _with_display_titles(films: DataFrame) -> DataFrame:
    title = col("title")
    return films.withColumns(
        {
            "display_title": POSTGRES.case_title(title),
            "display_title_tsql": TSQL.case_title(title),
        }
    )


def _build_campaign(
    spark: SparkSession, source: str, dialect: Dialect = POSTGRES
) -> Campaign:
    return Campaign(Sources(spark, source), dialect)
