"""DuckDB reference queries for the expected output of the intake streams after the final batch."""

from matinee.jobs.merges_sql import LATEST_FIRST_ORDER

STREAM_RENTAL_UPSERT = f"""
    SELECT *, count(*) OVER (PARTITION BY rental_id) AS rows_seen
    FROM rental WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY {LATEST_FIRST_ORDER}) = 1"""


def _inventory_not_exists_sql(from_clause: str) -> str:
    return f"NOT EXISTS (FROM {from_clause} WHERE inventory.inventory_id = rental.inventory_id)"


_WITH_FILM = "inventory JOIN film USING (film_id)"
_WITH_CATEGORY = (
    f"{_WITH_FILM} JOIN film_category USING (film_id) JOIN category USING (category_id)"
)

STREAM_KEY_CHECK = f"""
    SELECT rental_day, status, count(*) AS row_count
    FROM (
        SELECT rental_date::DATE AS rental_day, CASE
            WHEN inventory_id IS NULL THEN 'no_copy'
            WHEN {_inventory_not_exists_sql("inventory")} THEN 'unknown_copy'
            WHEN {_inventory_not_exists_sql(_WITH_FILM)} THEN 'unknown_film'
            WHEN {_inventory_not_exists_sql(_WITH_CATEGORY)} THEN 'no_category'
            WHEN customer_id IS NULL THEN 'no_customer' ELSE 'ok' END AS status
        FROM rental)
    GROUP BY ALL"""
