"""Top categories per customer, category benchmarks and category-based film recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    trunc,
    try_divide,
    when,
)

from matinee.functions.numbers import rounded_percentage
from matinee.operators.ranking import SortOrder, top_n_per_group
from matinee.operators.recommend import recommend_unseen
from matinee.plans.dialects import Dialect
from matinee.plans.facts import aggregate_facts

TOP_CATEGORIES = 2
RECOMMENDATIONS = 3


def rank_categories(counts: DataFrame, dialect: Dialect) -> DataFrame:
    """Add `category_rank`, and the customer's `total_rental_count` and `top_category_count`.

    All three share one shuffle. Each customer has one row per category name, regardless of rental volume.
    """
    customer_window = Window.partitionBy("customer_id")
    rank = dense_rank().over(customer_window.orderBy(*dialect.most_rented_first()))
    is_top = col("category_rank") <= TOP_CATEGORIES
    return counts.withColumn("category_rank", rank).withColumns(
        {
            "total_rental_count": F.sum("rental_count").over(customer_window),
            "top_category_count": count_if(is_top).over(customer_window),
        }
    )


def top_categories(ranks: DataFrame) -> DataFrame:
    top_ranked = ranks.filter(col("category_rank") <= TOP_CATEGORIES)
    return top_ranked.select(
        "customer_id", "category_name", "rental_count", "category_rank"
    )


def get_month_end_top_categories(
    rentals: DataFrame, film_categories: DataFrame
) -> DataFrame:
    """Return each non-null customer's top categories at the end of each month in which they rented.

    A category's running count is forward-filled until its next rental. A customer has at most one
    row per category and calendar month, so all the windows share one shuffle by customer.
    """
    valid_rentals = rentals.filter(
        "customer_id IS NOT NULL AND rental_date IS NOT NULL"
    )
    monthly_counts = aggregate_facts(
        valid_rentals.withColumn(
            "month_start", trunc(col("rental_date").cast("date"), "month")
        ),
        film_categories,
        ["customer_id", "month_start", "category_name"],
    )
    active_months = collect_set("month_start").over(Window.partitionBy("customer_id"))
    running_window = Window.partitionBy("customer_id", "category_name").orderBy(
        "month_start"
    )
    running_counts = monthly_counts.withColumn(
        "active_months", active_months
    ).withColumns(
        {
            "rental_count": F.sum("rental_count").over(running_window),
            "next_month": lead("month_start").over(running_window),
        }
    )
    effective_months = expr(
        "filter(active_months, m -> m >= month_start AND (m < next_month) IS NOT FALSE)"
    )
    return top_n_per_group(
        running_counts.withColumn("month_start", explode(effective_months)),
        ["customer_id", "month_start"],
        [desc("rental_count"), desc("recent_rental_date")],
        TOP_CATEGORIES,
        "category_rank",
    ).select(
        "customer_id", "month_start", "category_name", "rental_count", "category_rank"
    )


def total_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("customer_id").agg(
        F.sum("rental_count").alias("total_rental_count")
    )


def compute_category_averages(counts: DataFrame) -> DataFrame:
    """Compute each category's mean rental count per customer, rounded down."""
    average = expr("sum(rental_count) DIV count(*)")
    return counts.groupBy("category_name").agg(average.alias("category_average"))


def compute_category_benchmarks(ranks: DataFrame, dialect: Dialect) -> DataFrame:
    """Compute `percentile` and `average_comparison` for each observed (category, rental count) pair.

    The percentile is a percent rank that weights each customer by their number of top categories,
    and the null customer by 1. It is computed from a histogram of the counts, so no task sorts a
    category's customers: n facts yield fewer than sqrt(2n) distinct counts.
    """
    weight = when(isnull("customer_id"), 1).otherwise(col("top_category_count"))
    histogram = ranks.groupBy("category_name", "rental_count").agg(
        count("*").alias("customers"), F.sum(weight).alias("weight")
    )
    category_window = Window.partitionBy("category_name")
    preceding_weight = F.sum("weight").over(
        category_window.orderBy(desc("rental_count"))
    ) - col("weight")
    percent_rank = try_divide(
        preceding_weight, F.sum("weight").over(category_window) - 1
    )
    fact_count = expr("sum(rental_count * customers)").over(category_window)
    average = call_function("div", fact_count, F.sum("customers").over(category_window))
    return histogram.select(
        "category_name",
        "rental_count",
        (col("rental_count") - average).alias("average_comparison"),
        greatest(dialect.round_percentile(100 * percent_rank), lit(1)).alias(
            "percentile"
        ),
    )


def first_category_insights(ranks: DataFrame, dialect: Dialect) -> DataFrame:
    """Compare each non-null customer with the other viewers of their first-ranked category."""
    first_ranked = ranks.filter("category_rank = 1 AND customer_id IS NOT NULL")
    return first_ranked.join(
        compute_category_benchmarks(ranks, dialect), ["category_name", "rental_count"]
    ).select(
        "customer_id",
        "category_name",
        "rental_count",
        "average_comparison",
        "percentile",
    )


def second_category_insights(ranks: DataFrame) -> DataFrame:
    """Compute the second-ranked category's percentage of each customer's rentals; null for the null customer."""
    percentage = rounded_percentage(col("rental_count"), col("total_rental_count"))
    return ranks.filter("category_rank = 2").select(
        "customer_id",
        "category_name",
        "rental_count",
        when(isnotnull("customer_id"), percentage).alias("total_percentage"),
    )


def film_counts(
    rentals: DataFrame, film_categories: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return each rented film's total fact count, with one row per title and category."""
    film_weights = rentals.groupBy("film_id").agg(F.sum("weight").alias("weight"))
    fact_count = expr("sum(weight * facts_each)").over(Window.partitionBy("film_id"))
    counts = film_weights.join(film_categories, "film_id").withColumn(
        "rental_count", fact_count
    )
    return titles.join(counts, "film_id").select(
        "film_id", "title", "category_name", "rental_count"
    )


def get_seen_films(viewings: DataFrame, film_categories: DataFrame) -> DataFrame:
    """Return the (customer, film) pairs for rented films that have a known category."""
    return viewings.join(film_categories, "film_id", "left_semi").select(
        "customer_id", "film_id"
    )


def film_popularity_order() -> SortOrder:
    return [desc("rental_count"), "title"]


def recommend_by_category(
    top_ranked: DataFrame,
    films: DataFrame,
    viewings: DataFrame,
    skewed_customers: DataFrame | None = None,
    excluded_count: int | None = None,
) -> DataFrame:
    """Recommend the most rented unseen films in each top category; tied categories share one ranking."""
    return recommend_unseen(
        top_ranked.withColumnRenamed("rental_count", "max_skipped"),
        films,
        viewings.select("customer_id", "film_id"),
        list_key=["category_name"],
        order=film_popularity_order(),
        rank_within=["customer_id", "category_rank"],
        limit=RECOMMENDATIONS,
        large=skewed_customers,
        excluded_count=excluded_count,
    ).select(
        "customer_id",
        "category_name",
        "category_rank",
        "film_id",
        "title",
        "rental_count",
        "reco_rank",
    )
