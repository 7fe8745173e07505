"""DuckDB SQL equivalents of the source table profiling jobs."""

from matinee.jobs.profiling import LINKS, OWN_KEYS
from matinee.sources.layouts import CAMPAIGN_SOURCES


def _union_per_join(query: str) -> str:
    """Build a UNION ALL of `query` over each join's `keys` CTE.

    `keys` holds each non-null key with its left and right row counts (`l`, `r`), null where absent.
    """
    return " UNION ALL ".join(f"""(
        WITH keys AS (
            FROM (SELECT {key} AS key_value, count(*) AS l FROM {left} GROUP BY ALL)
            FULL JOIN (SELECT {key} AS key_value, count(*) AS r FROM {right} GROUP BY ALL)
            USING (key_value) WHERE key_value IS NOT NULL)
        SELECT '{left}' AS left_table, '{right}' AS right_table, '{key}' AS key_column, *
        FROM ({query}))""" for left, right, key in LINKS)


def _histogram_sql(table: str, key: str, **measures: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS measure, record_count, count({key}) AS key_count
        FROM (SELECT {key}, {agg_expr} AS record_count FROM {table} GROUP BY {key})
        GROUP BY record_count""" for name, agg_expr in measures.items()
    )


def _join_audit_sql(path_name: str, **steps: str) -> str:
    audits, from_clause = [], "rental"
    for step_no, (table, key) in enumerate(steps.items(), start=1):
        audits.append(f"""
        SELECT '{path_name}' AS path_name, {step_no} AS step_no, '{table}' AS table_name,
            count(*) AS rows_in, count(*) FILTER (matches = 0) AS rows_lost,
            count(*) FILTER (matches > 1) AS rows_multiplied,
            coalesce(sum(matches), 0)::BIGINT AS rows_out
        FROM (
            SELECT (SELECT count(*) FROM {table} WHERE {table}.{key} = wanted) AS matches
            FROM (SELECT {key} AS wanted FROM {from_clause}))""")
        from_clause += f" JOIN {table} USING ({key})"
    return " UNION ALL ".join(audits)


JOIN_KEY_PROFILE = _union_per_join("""
    SELECT count(l) AS left_keys, count(r) AS right_keys,
        count(*) - count(r) AS left_only, count(*) - count(l) AS right_only,
        count(l + r) AS shared_keys,
        coalesce(max(l), 0) AS left_max_rows, coalesce(max(r), 0) AS right_max_rows
    FROM keys""")

KEY_ROW_DISTRIBUTION = _union_per_join("""
    SELECT side, record_count, count(*) AS key_count
    FROM (SELECT 'left' AS side, l AS record_count FROM keys UNION ALL SELECT 'right', r FROM keys)
    WHERE record_count IS NOT NULL GROUP BY ALL""")

JOIN_ASSUMPTIONS = _union_per_join(
    " UNION ALL ".join(
        f"""SELECT '{assumption}' AS assumption, count(*) AS violating_keys,
            coalesce(sum({side}), 0)::BIGINT AS violating_rows, count(*) = 0 AS holds
        FROM keys WHERE {violation_condition}"""
        for assumption, side, violation_condition in [
            ("left_keys_all_match", "l", "r IS NULL"),
            ("right_keys_all_used", "r", "l IS NULL"),
            ("left_key_unique", "l", "l > 1"),
            ("right_key_unique", "r", "r > 1"),
        ]
    )
)

ORPHAN_KEYS = _union_per_join("""
    SELECT key_value, if(r IS NULL, 'left', 'right') AS found_in, coalesce(l, r) AS row_count
    FROM keys WHERE l + r IS NULL""")

RENTALS_PER_COPY_HISTOGRAM = f"""
    SELECT record_count, key_count FROM ({_histogram_sql("rental", "inventory_id", rows="count(*)")})"""

COPIES_PER_FILM_HISTOGRAM = _histogram_sql(
    "inventory",
    "film_id",
    distinct_copies="count(DISTINCT inventory_id)",
    copy_rows="count(inventory_id)",
)

FILMS_PER_CATEGORY_HISTOGRAM = _histogram_sql(
    "film_category",
    "category_id",
    film_rows="count(*)",
    distinct_films="count(DISTINCT film_id)",
)

DIMENSION_KEY_UNIQUENESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, record_count, count(*) AS key_count,
        count(*) FILTER (versions > 1) AS conflicting_keys
    FROM (
        SELECT count(*) AS record_count, count(DISTINCT whole_row) AS versions
        FROM {table} whole_row WHERE {key} IS NOT NULL GROUP BY {key})
    GROUP BY record_count""" for table, key in OWN_KEYS.items()
)

_FILM_JOIN_KEYS = {"inventory": "inventory_id", "film": "film_id"}
JOIN_STEP_AUDIT = f"""
    {_join_audit_sql("category", **_FILM_JOIN_KEYS, film_category="film_id", category="category_id")}
    UNION ALL {_join_audit_sql("actor", **_FILM_JOIN_KEYS, film_actor="film_id", actor="actor_id")}"""

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
        coalesce(max(frequency), 0) AS top_value_rows
    FROM (
        SELECT "{column}" AS value, count("{column}") OVER (PARTITION BY "{column}") AS frequency
        FROM {table})"""
    for table, schema in CAMPAIGN_SOURCES.items()
    for column in schema.columns
)
