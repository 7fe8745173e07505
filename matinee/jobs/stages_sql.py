"""DuckDB SQL versions of the individual campaign stages."""

from matinee.jobs.campaign_sql import (
    STAGE_QUERIES,
    actor_name,
    actor_sentence_sql,
    with_campaign_ctes,
    title_case,
)

COMPLETE_JOINT_DATASET = with_campaign_ctes(STAGE_QUERIES["complete_joint_dataset"])
CATEGORY_COUNTS = with_campaign_ctes(STAGE_QUERIES["category_counts"])
TOTAL_COUNTS = with_campaign_ctes(STAGE_QUERIES["total_counts"])
TOP_CATEGORIES = with_campaign_ctes(STAGE_QUERIES["top_categories"])
AVERAGE_CATEGORY_COUNT = with_campaign_ctes(STAGE_QUERIES["average_category_count"])
TOP_CATEGORY_PERCENTILE = with_campaign_ctes(STAGE_QUERIES["top_category_percentile"])
FIRST_CATEGORY_INSIGHTS = with_campaign_ctes(STAGE_QUERIES["first_category_insights"])
SECOND_CATEGORY_INSIGHTS = with_campaign_ctes(STAGE_QUERIES["second_category_insights"])
FILM_COUNTS = with_campaign_ctes(STAGE_QUERIES["film_counts"])
CATEGORY_FILM_EXCLUSIONS = with_campaign_ctes(STAGE_QUERIES["category_film_exclusions"])
ACTOR_JOINT_DATASET = with_campaign_ctes(STAGE_QUERIES["actor_joint_dataset"])
ACTOR_FILM_COUNTS = with_campaign_ctes(STAGE_QUERIES["actor_film_counts"])
ACTOR_FILM_EXCLUSIONS = with_campaign_ctes(STAGE_QUERIES["actor_film_exclusions"])

DISPLAY_TITLES = f"""
    SELECT DISTINCT film_id, title, {title_case("title")} AS display_title,
        {title_case("title", tsql=True)} AS display_title_tsql
    FROM film"""

RECOMMENDATION_TITLES = with_campaign_ctes(f"""
    FROM (
        SELECT customer_id, format('cat_{{}}_reco_{{}}', category_rank, reco_rank) AS slot, film_id, title
        FROM by_category
        UNION SELECT customer_id, 'actor_reco_' || reco_rank, film_id, title FROM by_actor)
    JOIN ({DISPLAY_TITLES}) USING (film_id, title)""")

INSIGHT_CATEGORY_SENTENCES = with_campaign_ctes("FROM sentences")

INSIGHT_TOP_ACTOR = with_campaign_ctes(f"""
    SELECT customer_id, actor_id, first_name, last_name,
        {actor_name()} AS actor_name, {actor_sentence_sql()} AS insight,
        {actor_name(tsql=True)} AS actor_name_tsql, {actor_sentence_sql(tsql=True)} AS insight_tsql
    FROM favourites""")

WIDE_CATEGORY_RECOS = with_campaign_ctes("FROM category_slots")
WIDE_ACTOR_RECOS = with_campaign_ctes("FROM actor_slots")

CAMPAIGN_PREVIEW = with_campaign_ctes(
    "SELECT customer_id, insights_actor FROM campaign ORDER BY ALL LIMIT 5", tsql=True
)
