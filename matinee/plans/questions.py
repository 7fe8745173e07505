"""Queries that answer the marketing team's fourteen questions about a campaign build.

Queries that return a single top result break ties by label in ascending order.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    cume_dist,
    desc,
    expr,
    greatest,
    least,
    lit,
    median,
    percentile,
)

from matinee.functions.numbers import exact_mean, round_half_up, rounded_percentage
from matinee.functions.text import fill_template
from matinee.operators.reshape import union_all
from matinee.plans import wording
from matinee.plans.campaign import Campaign


def most_recommended_title(build: Campaign) -> DataFrame:
    by_title = _get_recommended_titles(build).groupBy("title")
    return _get_top_row(by_title.agg(count("*").alias("recommendation_count")))


def campaign_customers(build: Campaign) -> DataFrame:
    return build.final_data_asset().agg(
        count_distinct("customer_id").alias("user_count")
    )


def catalogue_coverage(build: Campaign) -> DataFrame:
    title_count_df = _get_recommended_titles(build).agg(
        count_distinct("title").alias("titles")
    )
    counts_df = title_count_df.unionByName(
        build.catalogue_size(), allowMissingColumns=True
    )
    return counts_df.agg(
        rounded_percentage(F.sum("titles"), F.sum("film_rows")).alias("coverage_pct")
    )


def most_common_first_category(build: Campaign) -> DataFrame:
    return _get_top_row(_get_first_category_audiences(build))


def fourth_first_category(build: Campaign) -> DataFrame:
    rank = F.rank().over(Window.orderBy(desc("customer_count")))
    return (
        _get_first_category_audiences(build)
        .withColumn("place", rank)
        .filter("place = 4")
        .drop("place")
    )


def average_percentile(build: Campaign) -> DataFrame:
    mean = exact_mean("percentile").cast("decimal(5,2)")
    return build.first_category_insights().agg(mean.alias("average_percentile"))


def best_percentiles(build: Campaign) -> DataFrame:
    """Return the five best percentiles with their cumulative distribution.

    The distribution is computed over distinct percentiles (at most 100), not over customers.
    """
    by_percentile = build.first_category_insights().groupBy("percentile")
    cumulative_pct = 100 * cume_dist().over(Window.orderBy("percentile"))
    return (
        by_percentile.agg(count("*").alias("insight_count"))
        .withColumn(
            "cumulative_distribution", build.dialect.round_percentile(cumulative_pct)
        )
        .orderBy("percentile")
        .limit(5)
    )


def median_second_share(build: Campaign) -> DataFrame:
    return build.second_category_insights().agg(
        median("total_percentage").alias("median_value")
    )


def favourite_actor_p80(build: Campaign) -> DataFrame:
    """Return the 80th percentile of favourite-actor rental counts.

    Spark's exact percentile keeps one counter per distinct value, which is cheap here because
    rental counts have low cardinality.
    """
    quantile = percentile("rental_count", 0.8)
    return build.top_actor_counts().agg(quantile.alias("p80_rental_count"))


def average_films_watched(build: Campaign) -> DataFrame:
    mean = round_half_up(exact_mean("total_rental_count"))
    return build.total_counts().agg(mean.alias("average_count_films_watched"))


def most_common_category_pair(build: Campaign) -> DataFrame:
    by_pair = build.final_data_asset().groupBy(
        fill_template("{cat_1} and {cat_2}").alias("cat_combo")
    )
    return _get_top_row(by_pair.agg(count("*").alias("user_count")))


def most_watched_favourite(build: Campaign) -> DataFrame:
    full_name = wording.actor_name(build.dialect).alias("actor_full_name")
    by_actor_name = build.top_actor_counts().groupBy(full_name)
    return _get_top_row(
        by_actor_name.agg(F.sum("rental_count").alias("total_rental_count"))
    )


def average_favourite_rentals(build: Campaign) -> DataFrame:
    mean = round_half_up(exact_mean("rental_count"))
    return build.top_actor_counts().agg(mean.alias("average_rental_count"))


def most_common_mirrored_pair(build: Campaign) -> DataFrame:
    """Return the most common unordered category pair among those that occur in both orders."""
    pairs_df = (
        build.final_data_asset()
        .groupBy(
            least("cat_1", "cat_2").alias("a"), greatest("cat_1", "cat_2").alias("b")
        )
        .agg(
            count("*").alias("final_count"),
            expr("count_if(cat_1 < cat_2)").alias("forward"),
        )
        .filter("forward > 0 AND forward < final_count")
    )
    label = least(
        fill_template("{a} and {b} | {b} and {a}"),
        fill_template("{b} and {a} | {a} and {b}"),
    )
    return _get_top_row(pairs_df.select(label.alias("joint_combo"), "final_count"))


def _get_recommended_titles(build: Campaign) -> DataFrame:
    actor_titles_df = build.actor_recommendations().select("title")
    return actor_titles_df.union(build.category_recommendations().select("title"))


def _get_first_category_audiences(build: Campaign) -> DataFrame:
    """Count customers per top category name. The result is small enough to rank in one partition."""
    first_categories_df = build.top_categories().filter(
        "category_rank = 1 AND customer_id IS NOT NULL"
    )
    return first_categories_df.groupBy("category_name").agg(
        count("*").alias("customer_count")
    )


def _get_top_row(scores_df: DataFrame) -> DataFrame:
    label_col, score_col = scores_df.columns
    return scores_df.orderBy(desc(score_col), label_col).limit(1)


class Question(NamedTuple):
    """A query and the result columns to report as its answer and label."""

    ask: Callable[[Campaign], DataFrame]
    answer: str
    label: str | None = None


QUESTIONS = (
    Question(most_recommended_title, "recommendation_count", "title"),
    Question(campaign_customers, "user_count"),
    Question(catalogue_coverage, "coverage_pct"),
    Question(most_common_first_category, "customer_count", "category_name"),
    Question(fourth_first_category, "customer_count", "category_name"),
    Question(average_percentile, "average_percentile"),
    Question(best_percentiles, "cumulative_distribution", "percentile"),
    Question(median_second_share, "median_value"),
    Question(favourite_actor_p80, "p80_rental_count"),
    Question(average_films_watched, "average_count_films_watched"),
    Question(most_common_category_pair, "user_count", "cat_combo"),
    Question(most_watched_favourite, "total_rental_count", "actor_full_name"),
    Question(average_favourite_rentals, "average_rental_count"),
    Question(most_common_mirrored_pair, "final_count", "joint_combo"),
)


def answer_all_questions(build: Campaign) -> DataFrame:
    """Return all answers as (question, label, answer) rows, with questions numbered from 1."""
    return union_all(
        question.ask(build).select(
            lit(number).alias("question"),
            (col(question.label) if question.label else lit(None))
            .cast("string")
            .alias("label"),
            col(question.answer).cast("double").alias("answer"),
        )
        for number, question in enumerate(QUESTIONS, start=1)
    )
