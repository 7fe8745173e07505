"""DuckDB reference queries for the campaign, computed over every fact row and candidate.

These queries are deliberately unoptimized. Tests compare their results with the Spark jobs,
which pre-aggregate facts into weighted rows and prune candidates.
"""

from matinee.jobs.campaign import BUILD_STAGES

PAST_RENTALS = "(FROM rental WHERE rental_date < '2024-10-01')"
LATER_RENTALS = "(FROM rental WHERE rental_date >= '2024-10-01')"

_CAPITALIZED = "upper({0}[1]) || lower({0}[2:])"


def title_case(text: str, tsql: bool = False) -> str:
    capitalize_sql = _CAPITALIZED.format("piece")
    if tsql:
        return f"list_aggr([{capitalize_sql} FOR piece IN split({text}, ' ')], 'string_agg', ' ')"
    tokens_sql = rf"regexp_extract_all({text}, '[\pL\p{{Nd}}]+|[^\pL\p{{Nd}}]+')"
    return f"coalesce(list_aggr([{capitalize_sql} FOR piece IN {tokens_sql}], 'string_agg', ''), '')"


def actor_name(tsql: bool = False) -> str:
    capitalize = _CAPITALIZED.format if tsql else title_case
    return f"({capitalize('first_name')} || ' ' || {capitalize('last_name')})"


def actor_sentence_sql(tsql: bool = False) -> str:
    short_name_sql = (
        f"split_part({actor_name(tsql)}, ' ', 1) || ' '"
        if tsql
        else title_case("first_name")
    )
    return f"""format(
        'You''ve watched {{}} films featuring {{}}! '
        || 'Here are some other films {{}} stars in that might interest you!',
        rental_count, {actor_name(tsql)}, {short_name_sql})"""


def _reco_columns_sql(prefix: str, condition: str, tsql: bool) -> str:
    return ", ".join(
        f"max({title_case('title', tsql)}) FILTER ({condition} AND reco_rank = {rank})"
        f" AS {prefix}_reco_{rank}"
        for rank in (1, 2, 3)
    )


def with_campaign_ctes(
    query: str, *, tsql: bool = False, rentals: str = "rental"
) -> str:
    """Prefix `query` with CTEs for every campaign stage, computed from `rentals`."""
    null_ordering = "NULLS LAST" if tsql else "NULLS FIRST"
    return f"""
    WITH loans AS (
        SELECT r.customer_id, r.rental_id, r.rental_date, i.film_id, i.store_id
        FROM {rentals} r JOIN inventory i USING (inventory_id)),
    facts AS (
        SELECT loans.*, title, category.name AS category_name
        FROM loans JOIN film USING (film_id) JOIN film_category USING (film_id)
        JOIN category USING (category_id)),
    cast_facts AS (
        SELECT loans.*, title, actor_id, first_name, last_name
        FROM loans JOIN film USING (film_id) JOIN film_actor USING (film_id)
        JOIN actor USING (actor_id)),
    tastes AS (
        SELECT customer_id, category_name, count(*) AS rental_count,
            max(rental_date) AS recent_rental_date,
            dense_rank() OVER (
                PARTITION BY customer_id ORDER BY count(*) DESC, max(rental_date) DESC {null_ordering}
            )::INT AS category_rank
        FROM facts GROUP BY customer_id, category_name),
    top_tastes AS (FROM tastes WHERE category_rank <= 2),
    totals AS (SELECT customer_id, count(*) AS total_rental_count FROM facts GROUP BY ALL),
    averages AS (
        SELECT category_name, (sum(rental_count) // count(*))::BIGINT AS category_average
        FROM tastes GROUP BY ALL),
    percentiles AS (
        SELECT DISTINCT t.customer_id, t.category_name,
            greatest(1, {"round" if tsql else "round_even"}(100 * percent_rank() OVER (
                PARTITION BY t.category_name ORDER BY t.rental_count DESC), 0))::BIGINT AS percentile
        FROM tastes t LEFT JOIN top_tastes USING (customer_id)),
    insights AS (
        SELECT customer_id, category_name, category_rank, rental_count,
            rental_count - category_average AS average_comparison, percentile,
            NULL::BIGINT AS total_percentage
        FROM tastes JOIN percentiles USING (customer_id, category_name)
        JOIN averages USING (category_name) WHERE category_rank = 1
        UNION ALL
        SELECT customer_id, category_name, category_rank, rental_count, NULL, NULL,
            (200 * rental_count + total_rental_count) // (2 * total_rental_count)
        FROM tastes LEFT JOIN totals USING (customer_id) WHERE category_rank = 2),
    sentences AS (
        SELECT customer_id, category_name, category_rank, if(category_rank = 1,
            format('You''ve watched {{0}} {{1}} films, that''s {{2}} more than the Zelmora Video '
                || 'average and puts you in the top {{3}}% of {{1}} gurus!',
                rental_count, category_name, average_comparison, percentile),
            format('You''ve watched {{}} {{}} films making up {{}}% of your entire viewing history!',
                rental_count, category_name, coalesce(total_percentage::TEXT, ''))) AS insight
        FROM insights),
    shelf AS (
        FROM (SELECT DISTINCT film_id, title, category_name FROM facts)
        JOIN (SELECT film_id, count(*) AS rental_count FROM facts GROUP BY ALL) USING (film_id)),
    seen AS (SELECT DISTINCT customer_id, film_id FROM facts),
    by_category AS (
        SELECT customer_id, category_name, category_rank, film_id, title, shelf.rental_count,
            dense_rank() OVER (
                PARTITION BY customer_id, category_rank ORDER BY shelf.rental_count DESC, title
            )::INT AS reco_rank
        FROM top_tastes JOIN shelf USING (category_name) ANTI JOIN seen USING (customer_id, film_id)
        QUALIFY reco_rank <= 3),
    favourites AS (
        SELECT customer_id, actor_id, first_name, last_name, count(*) AS rental_count
        FROM cast_facts GROUP BY customer_id, actor_id, first_name, last_name
        QUALIFY rank() OVER (
            PARTITION BY customer_id
            ORDER BY count(*) DESC, max(rental_date) DESC {null_ordering}, first_name, last_name) = 1),
    filmographies AS (
        FROM (SELECT DISTINCT film_id, actor_id, title FROM cast_facts)
        JOIN (SELECT film_id, count(DISTINCT rental_id) AS rental_count FROM cast_facts GROUP BY ALL)
        USING (film_id)),
    barred AS (FROM seen UNION SELECT customer_id, film_id FROM by_category),
    by_actor AS (
        SELECT customer_id, first_name, last_name, favourites.rental_count, title, film_id, actor_id,
            dense_rank() OVER (
                PARTITION BY customer_id ORDER BY filmographies.rental_count DESC, title
            )::INT AS reco_rank
        FROM favourites JOIN filmographies USING (actor_id)
        ANTI JOIN barred USING (customer_id, film_id)
        QUALIFY reco_rank <= 3),
    category_slots AS (
        SELECT customer_id, {_reco_columns_sql("cat_1", "category_rank = 1", tsql)},
            {_reco_columns_sql("cat_2", "category_rank = 2", tsql)}
        FROM by_category GROUP BY customer_id),
    actor_slots AS (
        SELECT customer_id, {_reco_columns_sql("actor", "true", tsql)} FROM by_actor GROUP BY customer_id),
    campaign AS (
        SELECT {"ALL" if tsql else "DISTINCT"} customer_id,
            one.category_name AS cat_1, cat_1_reco_1, cat_1_reco_2, cat_1_reco_3,
            two.category_name AS cat_2, cat_2_reco_1, cat_2_reco_2, cat_2_reco_3,
            {actor_name(tsql)} AS actor, actor_reco_1, actor_reco_2, actor_reco_3,
            one.insight AS insights_cat_1, two.insight AS insights_cat_2,
            {actor_sentence_sql(tsql)} AS insights_actor
        FROM favourites JOIN category_slots USING (customer_id) JOIN actor_slots USING (customer_id)
        JOIN (FROM sentences WHERE category_rank = 1) one USING (customer_id)
        JOIN (FROM sentences WHERE category_rank = 2) two USING (customer_id))
    {query}"""


# Reference query for each materialized build stage.
STAGE_QUERIES = {
    "complete_joint_dataset": (
        "SELECT customer_id, film_id, title, rental_date, category_name FROM facts"
    ),
    "category_counts": "SELECT * EXCLUDE (category_rank) FROM tastes",
    "total_counts": "FROM totals",
    "top_categories": "SELECT * EXCLUDE (recent_rental_date) FROM top_tastes",
    "average_category_count": "FROM averages",
    "top_category_percentile": """
        SELECT customer_id, category_name, rental_count, category_rank, percentile
        FROM insights WHERE category_rank = 1""",
    "first_category_insights": """
        SELECT * EXCLUDE (category_rank, total_percentage) FROM insights WHERE category_rank = 1""",
    "second_category_insights": """
        SELECT customer_id, category_name, rental_count, total_percentage
        FROM insights WHERE category_rank = 2""",
    "film_counts": "FROM shelf",
    "category_film_exclusions": "FROM seen",
    "category_recommendations": "FROM by_category",
    "actor_joint_dataset": "SELECT * EXCLUDE (store_id) FROM cast_facts",
    "top_actor_counts": "FROM favourites",
    "actor_film_counts": "FROM filmographies",
    "actor_film_exclusions": "FROM barred",
    "actor_recommendations": "FROM by_actor",
    "final_data_asset": "FROM campaign",
}

CATEGORY_INSIGHTS = with_campaign_ctes("FROM insights")
CATEGORY_RECOMMENDATIONS = with_campaign_ctes("FROM by_category")
TOP_ACTOR_COUNTS = with_campaign_ctes("FROM favourites")
ACTOR_RECOMMENDATIONS = with_campaign_ctes("FROM by_actor")
FINAL_DATA_ASSET = with_campaign_ctes("FROM campaign")
FINAL_DATA_ASSET_TSQL = with_campaign_ctes("FROM campaign", tsql=True)
CAMPAIGN_BUILD_RESTART = with_campaign_ctes(
    " UNION ALL ".join(
        f"""SELECT {stage_no} AS stage_no, '{name}' AS stage_name, count(*) AS row_count,
            {stage_no} <= 11 AS reused FROM ({STAGE_QUERIES[name]})"""
        for stage_no, name in enumerate(BUILD_STAGES, start=1)
    )
)
