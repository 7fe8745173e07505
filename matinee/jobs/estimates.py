"""Approximate analytics using mergeable sketches, for queries that tolerate a few percent error.

Sketches have a fixed size and are merged map-side, so these jobs shuffle small summaries
where their exact counterparts shuffle every distinct value.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from matinee.jobs.profiling import LINKS, JoinSpec
from matinee.operators.joins import join_aggregated
from matinee.operators.reshape import (
    create_literal_df,
    prefix_columns,
    prepend_literal_columns,
    union_all,
)
from matinee.operators.similarity import find_similar_sets
from matinee.operators.skew import estimate_frequent_keys, group_by_partition_batch
from matinee.plans import facts
from matinee.plans.campaign import Campaign
from matinee.sources.scratch import materialize
from matinee.sources.tables import Sources

__all__ = [
    "approx_category_reach",
    "approx_actor_audience",
    "approx_key_overlap",
    "approx_category_thresholds",
    "approx_hot_keys",
    "approx_similar_customers",
]

# Sketches keep 2 ** 14 buckets or hashes, for a standard error of about 0.8 percent.
SKETCH_BITS = 14

THRESHOLD_PERCENTS = (50, 80, 90, 99)

WATCHED_KEYS = (
    ("rental", "customer_id"),
    ("rental", "inventory_id"),
    ("inventory", "film_id"),
    ("film_category", "category_id"),
    ("film_actor", "actor_id"),
)
# Allowing for sketch error, this detects every key above 1% of rows and none below 0.5%.
HOT_KEY_SHARE = 0.0075

SIMILAR_HISTORY = Fraction(3, 5)
MIN_HISTORY_FILMS = 5


def approx_category_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts per category."""
    build = Campaign(Sources(spark, source))
    (film_categories_df,) = build.keep(build.film_categories)
    month = trunc(col("rental_date").cast("date"), "month").alias("month_start")
    monthly_df = (
        build.rented()
        .filter("customer_id IS NOT NULL AND rental_date IS NOT NULL")
        .join(film_categories_df, "film_id")
        .groupBy("category_name", month)
        .agg(
            expr("sum(weight * facts_each)").alias("rental_count"),
            _hll_sketch("customer_id"),
        )
    )
    cumulative_window = Window.partitionBy("category_name").orderBy("month_start")
    return monthly_df.withColumns(
        {
            "month_customers": hll_sketch_estimate("customer_id"),
            "customers_to_date": hll_sketch_estimate(
                hll_union_agg("customer_id").over(cumulative_window)
            ),
        }
    ).drop("customer_id")


def approx_actor_audience(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct customers and rentals per actor, to size actor-themed mailings.

    Rentals are pre-aggregated into sketches per film, so only the sketches fan out in the actor join.
    """
    build = Campaign(Sources(spark, source))
    sources = build.sources
    actor_row_counts_df = (
        sources["actor"].groupBy("actor_id").agg(count("*").alias("name_rows"))
    )
    credits_df = facts.film_credits(
        sources["film"], sources["film_actor"], actor_row_counts_df
    )
    rentals_by_film = build.rented().groupBy("film_id")
    rentals_by_film = rentals_by_film.agg(
        F.sum("weight").alias("weight"),
        _hll_sketch("customer_id"),
        _hll_sketch("rental_id"),
    )
    return (
        join_aggregated(credits_df, rentals_by_film, "film_id")
        .groupBy("actor_id")
        .agg(
            expr("sum(weight * facts_each)").alias("fact_count"),
            hll_sketch_estimate(hll_union_agg("customer_id")).alias("audience"),
            hll_sketch_estimate(hll_union_agg("rental_id")).alias("rentals"),
        )
    )


def approx_key_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each join's distinct left, right and shared keys using one Theta sketch per column."""
    sources = Sources(spark, source)
    key_columns = sorted(
        {
            (table, join_spec.key_column)
            for join_spec in LINKS
            for table in join_spec[:2]
        }
    )
    sketches_df = union_all(
        prepend_literal_columns(
            _build_key_sketch(sources[table], key), table=table, column=key
        )
        for table, key in key_columns
    )
    joins_df = create_literal_df(spark, [join_spec._asdict() for join_spec in LINKS])
    for side in ("left", "right"):
        side_sketches_df = prefix_columns(sketches_df, side).withColumnRenamed(
            f"{side}_column", "key_column"
        )
        joins_df = joins_df.join(side_sketches_df, [f"{side}_table", "key_column"])
    left_count = theta_sketch_estimate("left_sketch")
    right_count = theta_sketch_estimate("right_sketch")
    shared_count = theta_sketch_estimate(
        theta_intersection("left_sketch", "right_sketch")
    )
    return joins_df.select(
        *JoinSpec._fields,
        left_count.alias("left_keys"),
        right_count.alias("right_keys"),
        least(shared_count, left_count, right_count).alias("shared_keys"),
    )


def approx_category_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 50th, 80th, 90th and 99th percentiles of customer rental counts per category."""
    counts_df = (
        Campaign(Sources(spark, source))
        .category_counts()
        .filter("customer_id IS NOT NULL")
    )
    quantiles = percentile_approx(
        "rental_count", [percent / 100 for percent in THRESHOLD_PERCENTS]
    )
    summary_df = counts_df.groupBy("category_name").agg(
        map_from_arrays(lit(list(THRESHOLD_PERCENTS)), quantiles).alias("thresholds"),
        count("*").alias("customer_count"),
    )
    thresholds = explode("thresholds").alias("quantile_pct", "rental_threshold")
    return summary_df.select("category_name", thresholds, "customer_count")


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find hot keys, such as shared accounts, that make up at least 1 percent of a table's rows."""
    sources = Sources(spark, source)
    return union_all(
        prepend_literal_columns(
            estimate_frequent_keys(sources[table], key, HOT_KEY_SHARE),
            table_name=table,
            column_name=key,
        )
        for table, key in WATCHED_KEYS
    )


def approx_similar_customers(spark: SparkSession, source: str) -> DataFrame:
    """Find customer pairs with near-duplicate rental histories, such as accounts in one household."""
    viewed_df = facts.get_viewed_pairs(Campaign(Sources(spark, source)).rented())
    histories_df = materialize(viewed_df.toDF("owner", "item"), "viewed")
    pairs_df = find_similar_sets(
        histories_df, threshold=SIMILAR_HISTORY, min_size=MIN_HISTORY_FILMS
    )
    return pairs_df.toDF(
        "customer_id", "other_customer_id", "shared_films", "similarity"
    )


def _build_key_sketch(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with a Theta sketch of the `key` column, for use in set intersections."""
    partial_sketches_df = group_by_partition_batch(rows.select(key)).agg(
        theta_sketch_agg(key, SKETCH_BITS).alias("part")
    )
    return partial_sketches_df.agg(theta_union_agg("part", SKETCH_BITS).alias("sketch"))


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, SKETCH_BITS).alias(column)
