"""DuckDB SQL versions of the business reports."""

from matinee.jobs.campaign_sql import with_campaign_ctes

_PRICES = "(SELECT film_id, max(rental_rate) AS price FROM film GROUP BY ALL)"

SALES_BY_FILM_CATEGORY = with_campaign_ctes(f"""
    SELECT category_name, count(*) AS sale_count, sum(price)::DECIMAL(18, 2) AS total_sales
    FROM (SELECT DISTINCT rental_id, film_id, category_name FROM facts WHERE rental_id IS NOT NULL)
    JOIN {_PRICES} USING (film_id) GROUP BY ALL""")

SALES_BY_STORE = with_campaign_ctes(f"""
    SELECT store.store_id, first_name || ' ' || last_name AS manager, count(price) AS sale_count,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS total_sales
    FROM store LEFT JOIN staff ON staff_id = manager_staff_id
    LEFT JOIN (
        SELECT DISTINCT rental_id, film_id, store_id, price
        FROM loans JOIN {_PRICES} USING (film_id) WHERE rental_id IS NOT NULL
    ) sales ON sales.store_id = store.store_id
    GROUP BY ALL""")

MONTHLY_TOP_CATEGORIES = with_campaign_ctes("""
    SELECT customer_id, month_start, category_name, count(*) AS rental_count,
        dense_rank() OVER (
            PARTITION BY customer_id, month_start ORDER BY count(*) DESC, max(rental_date) DESC
        )::INT AS category_rank
    FROM (SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS month_start FROM facts)
    JOIN facts USING (customer_id)
    WHERE rental_date < month_start + INTERVAL 1 MONTH
    GROUP BY customer_id, month_start, category_name
    QUALIFY category_rank <= 2""")
