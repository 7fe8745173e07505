"""DuckDB reference queries for the expected output of the insight streams after the final batch."""

from matinee.jobs.campaign_sql import LATER_RENTALS, PAST_RENTALS, with_campaign_ctes

STREAM_TOP_CATEGORIES = with_campaign_ctes("FROM top_tastes")
STREAM_FAVOURITE_ACTORS = with_campaign_ctes("FROM favourites")
STREAM_CATEGORY_RECOMMENDATIONS = with_campaign_ctes("FROM by_category")

STREAM_WEEKLY_TOP_FILMS = with_campaign_ctes("""
    SELECT *, row_number() OVER (
        PARTITION BY week_start, category_name ORDER BY rental_count DESC, film_id)::INT AS film_rank
    FROM (
        SELECT date_trunc('week', rental_date)::DATE AS week_start, category_name, film_id,
            count(DISTINCT rental_id) AS rental_count
        FROM facts WHERE rental_date IS NOT NULL AND rental_id IS NOT NULL GROUP BY ALL)
    QUALIFY film_rank <= 3""")

STREAM_CAMPAIGN_CONVERSIONS = with_campaign_ctes(
    f"""
    SELECT customer_id, film_id, offer_source, min(rental_date) AS first_rental_date,
        count(DISTINCT rental_id) AS rental_count
    FROM {LATER_RENTALS} JOIN inventory USING (inventory_id)
    JOIN (
        SELECT customer_id, film_id, 'category' AS offer_source FROM by_category
        UNION SELECT customer_id, film_id, 'actor' FROM by_actor) USING (customer_id, film_id)
    GROUP BY ALL""",
    rentals=PAST_RENTALS,
)
