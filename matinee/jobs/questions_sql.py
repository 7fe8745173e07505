"""DuckDB SQL equivalents of the business question jobs."""

from matinee.jobs.campaign_sql import actor_name, with_campaign_ctes
from matinee.plans.questions import QUESTIONS

_RECOMMENDED_TITLES = (
    "(SELECT title FROM by_category UNION ALL SELECT title FROM by_actor)"
)
_FIRST_CATEGORY_COUNTS = """
    SELECT category_name, count(*) AS customer_count
    FROM insights WHERE category_rank = 1 GROUP BY category_name"""
_CATEGORY_PAIRS = "(SELECT cat_1, cat_2, count(*) AS n FROM campaign GROUP BY ALL)"


def _divide_half_up_sql(dividend: str, divisor: str) -> str:
    return f"((2 * {dividend} + {divisor}) // nullif(2 * {divisor}, 0))::BIGINT"


def _top_row_sql(query: str) -> str:
    return f"FROM ({query}) ORDER BY #2 DESC, #1 LIMIT 1"


def _best_percentiles_sql(round_function: str) -> str:
    return f"""
        SELECT percentile, count(*) AS insight_count,
            {round_function}(100 * cume_dist() OVER (ORDER BY percentile), 0)::BIGINT
            AS cumulative_distribution
        FROM insights WHERE category_rank = 1 GROUP BY percentile ORDER BY percentile LIMIT 5"""


def _most_watched_actor_sql(name_expr: str) -> str:
    return _top_row_sql(f"""
        SELECT {name_expr} AS actor_full_name, sum(rental_count)::BIGINT AS total_rental_count
        FROM favourites GROUP BY ALL""")


def _report_sql(answer_queries: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT {question_no} AS question, {question.label or "NULL"}::TEXT AS label,
            {question.answer}::DOUBLE AS answer FROM ({answer_queries[question.ask.__name__]})"""
        for question_no, question in enumerate(QUESTIONS, start=1)
    )


_ANSWER_QUERIES = {
    "most_recommended_title": _top_row_sql(
        f"SELECT title, count(*) AS recommendation_count FROM {_RECOMMENDED_TITLES} GROUP BY ALL"
    ),
    "campaign_customers": "SELECT count(DISTINCT customer_id) AS user_count FROM campaign",
    "catalogue_coverage": f"""
        SELECT {_divide_half_up_sql("100 * count(DISTINCT title)", "(SELECT count(*) FROM film)")}
            AS coverage_pct
        FROM {_RECOMMENDED_TITLES}""",
    "most_common_first_category": _top_row_sql(_FIRST_CATEGORY_COUNTS),
    "fourth_first_category": f"{_FIRST_CATEGORY_COUNTS} QUALIFY rank() OVER (ORDER BY count(*) DESC) = 4",
    "average_percentile": f"""
        SELECT (0.01 * {_divide_half_up_sql("100 * sum(percentile)", "count(percentile)")})::DECIMAL(5, 2)
            AS average_percentile
        FROM insights""",
    "best_percentiles": _best_percentiles_sql("round_even"),
    "median_second_share": "SELECT median(total_percentage::DOUBLE) AS median_value FROM insights",
    "favourite_actor_p80": """
        SELECT quantile_cont(rental_count::DOUBLE, 0.8) AS p80_rental_count FROM favourites""",
    "average_films_watched": f"""
        SELECT {_divide_half_up_sql("sum(total_rental_count)", "count(*)")} AS average_count_films_watched
        FROM totals""",
    "most_common_category_pair": _top_row_sql(
        "SELECT cat_1 || ' and ' || cat_2 AS cat_combo, count(*) AS user_count"
        " FROM campaign GROUP BY ALL"
    ),
    "most_watched_favourite": _most_watched_actor_sql(actor_name()),
    "average_favourite_rentals": f"""
        SELECT {_divide_half_up_sql("sum(rental_count)", "count(*)")} AS average_rental_count FROM favourites""",
    "most_common_mirrored_pair": _top_row_sql(
        f"""
        SELECT format('{{0}} and {{1}} | {{1}} and {{0}}', there.cat_1, there.cat_2) AS joint_combo,
            there.n + back.n AS final_count
        FROM {_CATEGORY_PAIRS} there
        JOIN {_CATEGORY_PAIRS} back ON (there.cat_1, there.cat_2) = (back.cat_2, back.cat_1)"""
    ),
}
_TSQL_ANSWER_QUERIES = _ANSWER_QUERIES | {
    "best_percentiles": _best_percentiles_sql("round"),
    "most_watched_favourite": _most_watched_actor_sql(actor_name(tsql=True)),
}

MOST_RECOMMENDED_TITLE = with_campaign_ctes(_ANSWER_QUERIES["most_recommended_title"])
CAMPAIGN_CUSTOMERS = with_campaign_ctes(_ANSWER_QUERIES["campaign_customers"])
CATALOGUE_COVERAGE = with_campaign_ctes(_ANSWER_QUERIES["catalogue_coverage"])
MOST_COMMON_FIRST_CATEGORY = with_campaign_ctes(
    _ANSWER_QUERIES["most_common_first_category"]
)
FOURTH_FIRST_CATEGORY = with_campaign_ctes(_ANSWER_QUERIES["fourth_first_category"])
AVERAGE_PERCENTILE = with_campaign_ctes(_ANSWER_QUERIES["average_percentile"])
BEST_PERCENTILES = with_campaign_ctes(_ANSWER_QUERIES["best_percentiles"])
MEDIAN_SECOND_SHARE = with_campaign_ctes(_ANSWER_QUERIES["median_second_share"])
FAVOURITE_ACTOR_P80 = with_campaign_ctes(_ANSWER_QUERIES["favourite_actor_p80"])
AVERAGE_FILMS_WATCHED = with_campaign_ctes(_ANSWER_QUERIES["average_films_watched"])
MOST_COMMON_CATEGORY_PAIR = with_campaign_ctes(
    _ANSWER_QUERIES["most_common_category_pair"]
)
MOST_WATCHED_FAVOURITE = with_campaign_ctes(_ANSWER_QUERIES["most_watched_favourite"])
AVERAGE_FAVOURITE_RENTALS = with_campaign_ctes(
    _ANSWER_QUERIES["average_favourite_rentals"]
)
MOST_COMMON_MIRRORED_PAIR = with_campaign_ctes(
    _ANSWER_QUERIES["most_common_mirrored_pair"]
)

CAMPAIGN_QUESTIONS_REPORT = with_campaign_ctes(_report_sql(_ANSWER_QUERIES))
CAMPAIGN_QUESTIONS_REPORT_TSQL = with_campaign_ctes(
    _report_sql(_TSQL_ANSWER_QUERIES), tsql=True
)
