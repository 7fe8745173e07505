"""DuckDB SQL queries that fully recompute the expected results of the merge jobs."""

from matinee.jobs.campaign_sql import PAST_RENTALS, with_campaign_ctes
from matinee.jobs.ingest_sql import valid_records_sql
from matinee.plans.history import RENTAL_RECENCY_COLUMNS
from matinee.sources.layouts import RENTAL

LATEST_FIRST_ORDER = ", ".join(
    f"{column} DESC NULLS LAST" for column in RENTAL_RECENCY_COLUMNS
)

RENTAL_DELIVERY_UPSERT = f"""
    WITH states AS (
        SELECT *, false AS delivered FROM rental
        UNION ALL SELECT * EXCLUDE (line_id), true FROM ({valid_records_sql(RENTAL)}))
    SELECT * EXCLUDE (delivered),
        CASE WHEN bool_and(delivered) OVER (PARTITION BY rental_id) THEN 'inserted'
            WHEN delivered THEN 'updated' ELSE 'unchanged' END AS merge_action
    FROM states WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY {LATEST_FIRST_ORDER}, delivered) = 1"""

CATEGORY_COUNTS_INCREMENTAL = """
    SELECT customer_id, name AS category_name, count(*) AS rental_count,
        max(rental_date) AS recent_rental_date,
        max(CASE WHEN rental.last_update >= '2024-10-01' THEN 3
            WHEN rental.last_update >= '2024-07-01' THEN 2 ELSE 1 END) AS last_batch
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    JOIN film_category USING (film_id) JOIN category USING (category_id)
    GROUP BY ALL"""

CAMPAIGN_REFRESH_MERGE = f"""
    WITH earlier AS ({with_campaign_ctes("FROM campaign", rentals=PAST_RENTALS)}),
    later AS ({with_campaign_ctes("FROM campaign")}),
    altered AS ((FROM earlier EXCEPT FROM later) UNION (FROM later EXCEPT FROM earlier))
    SELECT customer_id,
        CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted'
            WHEN customer_id IN (SELECT customer_id FROM altered) THEN 'updated'
            ELSE 'unchanged' END AS merge_action,
        coalesce(was, 0) AS old_rows, coalesce(now, 0) AS new_rows
    FROM (SELECT customer_id, count(*) AS was FROM earlier GROUP BY ALL)
    FULL JOIN (SELECT customer_id, count(*) AS now FROM later GROUP BY ALL) USING (customer_id)"""
