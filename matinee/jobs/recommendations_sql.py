"""DuckDB SQL versions of the additional recommendation jobs, enumerating all candidates and pairs."""

from matinee.jobs.campaign_sql import with_campaign_ctes

VIEWED = """(
    SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id)
    WHERE customer_id IS NOT NULL AND film_id IS NOT NULL)"""

_RECO_RANK = """
    dense_rank() OVER (PARTITION BY customer_id ORDER BY rental_count DESC, title)::INT AS reco_rank"""

FALLBACK_RECOMMENDATIONS = with_campaign_ctes(f"""
    SELECT customer_id, film_id, title, rental_count, {_RECO_RANK}
    FROM (
        SELECT customer_id, unnest((SELECT list(DISTINCT film_id) FROM shelf)) AS film_id
        FROM (SELECT customer_id FROM rental EXCEPT SELECT customer_id FROM campaign))
    JOIN (SELECT DISTINCT film_id, title, rental_count FROM shelf) USING (film_id)
    ANTI JOIN seen USING (customer_id, film_id)
    WHERE customer_id IS NOT NULL QUALIFY reco_rank <= 3""")

HOME_STORE_RECOMMENDATIONS = with_campaign_ctes(f"""
    SELECT DISTINCT customer_id, store_id, film_id, title, rental_count, {_RECO_RANK}
    FROM (
        SELECT customer_id, store_id FROM facts WHERE store_id IS NOT NULL
        GROUP BY customer_id, store_id
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id) = 1)
    JOIN (SELECT customer_id, category_name FROM tastes WHERE category_rank = 1) USING (customer_id)
    JOIN shelf USING (category_name)
    SEMI JOIN inventory USING (store_id, film_id) ANTI JOIN seen USING (customer_id, film_id)
    QUALIFY reco_rank <= 3""")

FILMS_RENTED_TOGETHER = """
    WITH taken AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, rental_date) AS visit, film_id
        FROM rental JOIN inventory USING (inventory_id)
        WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL AND film_id IS NOT NULL),
    counted AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS visits FROM taken)
    SELECT one.film_id, other.film_id AS other_film_id,
        row_number() OVER (PARTITION BY one.film_id ORDER BY count(*) DESC, other.film_id)::INT
        AS pair_rank,
        count(*) AS pair_visits, count(*) / one.visits AS confidence,
        confidence / (other.visits / (SELECT max(visit) FROM taken)) AS lift
    FROM counted one JOIN counted other ON one.visit = other.visit AND one.film_id != other.film_id
    GROUP BY one.film_id, other.film_id, one.visits, other.visits
    HAVING pair_visits >= 2 QUALIFY pair_rank <= 5"""

ALSO_RENTED_RECOMMENDATIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, film_id)::INT
        AS reco_rank
    FROM (
        SELECT customer_id, other_film_id AS film_id, sum(pair_visits)::BIGINT AS score
        FROM {VIEWED} JOIN ({FILMS_RENTED_TOGETHER}) USING (film_id) GROUP BY ALL)
    ANTI JOIN {VIEWED} USING (customer_id, film_id)
    QUALIFY reco_rank <= 3"""

RETAIL_BRAND_RECOMMENDATIONS = """
    WITH bought AS (
        SELECT o_custkey, o_orderdate, p_partkey, p_name, p_brand
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
        WHERE o_custkey IS NOT NULL AND p_brand IS NOT NULL),
    brands AS (
        SELECT o_custkey, p_brand, dense_rank() OVER (
            PARTITION BY o_custkey ORDER BY count(*) DESC, max(o_orderdate) DESC NULLS FIRST
        )::INT AS brand_rank
        FROM bought GROUP BY o_custkey, p_brand QUALIFY brand_rank <= 2),
    chart AS (SELECT p_brand, p_partkey, p_name, count(*) AS purchase_count FROM bought GROUP BY ALL)
    SELECT *, row_number() OVER (
        PARTITION BY o_custkey, brand_rank ORDER BY purchase_count DESC, p_name NULLS LAST, p_partkey
    )::INT AS reco_rank
    FROM brands JOIN chart USING (p_brand) ANTI JOIN bought USING (o_custkey, p_partkey)
    QUALIFY reco_rank <= 3"""
