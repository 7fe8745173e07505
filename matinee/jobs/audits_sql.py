"""DuckDB reference queries for the campaign audit jobs."""

from matinee.jobs.campaign_sql import LATER_RENTALS, PAST_RENTALS, with_campaign_ctes
from matinee.sources.layouts import CAMPAIGN


def _not_exists_sql(relation: str) -> str:
    return f"NOT EXISTS (FROM {relation} part WHERE part.customer_id = customers.customer_id)"


CAMPAIGN_DROPOUTS = with_campaign_ctes(f"""
    SELECT customer_id, CASE
        WHEN {_not_exists_sql("top_tastes")} THEN 'no_category'
        WHEN {_not_exists_sql("(FROM tastes WHERE category_rank = 2)")} THEN 'no_second_category'
        WHEN {_not_exists_sql("favourites")} THEN 'no_actor'
        WHEN {_not_exists_sql("by_category")} THEN 'no_category_recommendation'
        ELSE 'no_actor_recommendation' END AS reason, rental_rows
    FROM (SELECT customer_id, count(*) AS rental_rows FROM rental GROUP BY ALL) customers
    WHERE customer_id IS NOT NULL AND {_not_exists_sql("campaign")}""")

_VALUE_SETS = "SELECT customer_id AS customer, list_sort(list(DISTINCT COLUMNS(*))) FROM campaign GROUP BY 1"

DIALECT_DIFFERENCES = f"""
    WITH one AS ({with_campaign_ctes(_VALUE_SETS)}), other AS ({with_campaign_ctes(_VALUE_SETS, tsql=True)})
    """ + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS customers_compared,
        count(*) FILTER (one.{column} IS DISTINCT FROM other.{column}) AS customers_differing
    FROM one FULL JOIN other USING (customer)""" for column in CAMPAIGN.columns
)

RECOMMENDATION_BACKTEST = with_campaign_ctes(
    f"""
    SELECT section, reco_rank, count(*) AS recommended, count(hit) AS hits,
        count(hit) / count(*) AS hit_rate
    FROM (
        SELECT 'cat_' || category_rank AS section, reco_rank, customer_id, film_id FROM by_category
        UNION SELECT 'actor', reco_rank, customer_id, film_id FROM by_actor)
    LEFT JOIN (
        SELECT DISTINCT customer_id, film_id, true AS hit
        FROM {LATER_RENTALS} JOIN inventory USING (inventory_id)) USING (customer_id, film_id)
    WHERE customer_id IS NOT NULL GROUP BY section, reco_rank""",
    rentals=PAST_RENTALS,
)
