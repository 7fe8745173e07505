"""Email content: sentence templates, title casing and assembly of the wide campaign table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from matinee.functions.text import fill_template
from matinee.operators.reshape import pivot_slots
from matinee.plans.categories import RECOMMENDATIONS, TOP_CATEGORIES
from matinee.plans.dialects import Dialect
from matinee.sources.layouts import CAMPAIGN

DEFAULT_BRAND = "Zelmora Video"

# Verbatim templates for the three sentences in the email.
FIRST_CATEGORY_TEMPLATE = (
    "You've watched {rental_count} {category_name} films, that's {average_comparison} more than "
    "the {brand} average and puts you in the top {percentile}% of {category_name} gurus!"
)
SECOND_CATEGORY_TEMPLATE = (
    "You've watched {rental_count} {category_name} films making up {total_percentage}% of your "
    "entire viewing history!"
)
ACTOR_TEMPLATE = (
    "You've watched {rental_count} films featuring {actor_name}! Here are some other films "
    "{short_name} stars in that might interest you!"
)

CATEGORY_SLOT_TEMPLATE = "cat_{category_rank}_reco_{reco_rank}"
ACTOR_SLOT_TEMPLATE = "actor_reco_{reco_rank}"


def render_first_category_sentence(brand: str) -> Column:
    return fill_template(FIRST_CATEGORY_TEMPLATE, brand=lit(brand))


def render_second_category_sentence() -> Column:
    return fill_template(SECOND_CATEGORY_TEMPLATE)


def actor_name(dialect: Dialect) -> Column:
    return concat_ws(
        " ", *(dialect.case_name(col(name)) for name in ("first_name", "last_name"))
    )


def render_actor_sentence(dialect: Dialect) -> Column:
    full_name = actor_name(dialect)
    short_name = dialect.short_name(dialect.case_name(col("first_name")), full_name)
    return fill_template(ACTOR_TEMPLATE, actor_name=full_name, short_name=short_name)


def category_slots(recommendations_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Pivot category recommendations to one row per customer."""
    slot_ranks = [
        {"category_rank": category_rank, "reco_rank": reco_rank}
        for category_rank in range(1, TOP_CATEGORIES + 1)
        for reco_rank in range(1, RECOMMENDATIONS + 1)
    ]
    return _pivot_recommendations(
        recommendations_df, dialect, CATEGORY_SLOT_TEMPLATE, slot_ranks
    )


def actor_slots(recommendations_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Pivot actor recommendations to one row per customer."""
    slot_ranks = [
        {"reco_rank": reco_rank} for reco_rank in range(1, RECOMMENDATIONS + 1)
    ]
    return _pivot_recommendations(
        recommendations_df, dialect, ACTOR_SLOT_TEMPLATE, slot_ranks
    )


def _pivot_recommendations(
    recommendations_df: DataFrame,
    dialect: Dialect,
    slot_template: str,
    slot_ranks: list[dict[str, int]],
) -> DataFrame:
    """Pivot titles into slot columns, breaking ties by the maximum title after case conversion."""
    slots = {slot_template.format(**ranks): ranks for ranks in slot_ranks}
    formatted_df = recommendations_df.withColumn(
        "title", dialect.case_title(col("title"))
    )
    return pivot_slots(formatted_df, "customer_id", "title", slots)


def assemble_campaign(
    first_insights_df: DataFrame,
    second_insights_df: DataFrame,
    top_actors_df: DataFrame,
    category_recos_df: DataFrame,
    actor_recos_df: DataFrame,
    dialect: Dialect,
    brand: str,
) -> DataFrame:
    """Build one row per combination of customer, first category, second category and favourite actor.

    The inner joins drop customers who are missing from any of the five inputs.
    """
    # Render the sentences after the shuffle that co-partitions the inputs by customer.
    first_df = first_insights_df.repartition("customer_id").select(
        "customer_id",
        col("category_name").alias("cat_1"),
        render_first_category_sentence(brand).alias("insights_cat_1"),
    )
    second_df = second_insights_df.repartition("customer_id").select(
        "customer_id",
        col("category_name").alias("cat_2"),
        render_second_category_sentence().alias("insights_cat_2"),
    )
    actor_df = top_actors_df.repartition("customer_id").select(
        "customer_id",
        actor_name(dialect).alias("actor"),
        render_actor_sentence(dialect).alias("insights_actor"),
    )
    if not dialect.keeps_repeats:
        # Only actors who share a name can produce duplicates, so there is no need to deduplicate after the join.
        actor_df = actor_df.distinct()

    campaign_df = first_df
    for df in (
        second_df,
        actor_df,
        category_slots(category_recos_df, dialect),
        actor_slots(actor_recos_df, dialect),
    ):
        campaign_df = campaign_df.join(df, "customer_id")
    return CAMPAIGN.conform(campaign_df)
