"""Business reports: sales summaries and monthly snapshots of customers' top categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, trunc, zeroifnull

from matinee.operators.joins import join_aggregated
from matinee.operators.reshape import create_literal_df
from matinee.plans import categories, facts
from matinee.plans.campaign import Campaign
from matinee.sources.layouts import MONEY
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, Table
from matinee.sources.tables import Sources

__all__ = ["sales_by_film_category", "sales_by_store", "monthly_top_categories"]


def sales_by_film_category(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each category's sales at list price, as CSV.

    Rentals are deduplicated, then counted in full under each of the film's categories.
    """
    build = Campaign(Sources(spark, source))
    rental_counts = facts.count_distinct_rentals(
        build.rented().filter("rental_id IS NOT NULL"), "film_id"
    )
    film_sales = rental_counts.join(_get_list_prices(build.sources["film"]), "film_id")
    summary = film_sales.join(build.film_categories(), "film_id").groupBy(
        "category_name"
    )
    return _export_summary_csv(
        Store(spark, output)["sales_by_film_category"],
        summary.agg(*_sales_aggregates()),
    )


def sales_by_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each store's manager and sales at list price, as CSV; stores with no sales show zeros."""
    sources = Sources(spark, source)
    rentals = sources["rental"].filter("rental_id IS NOT NULL")
    film_rentals = facts.join_rentals_to_films(
        rentals, facts.copies(sources["inventory"], "store_id")
    )
    rental_counts = facts.count_distinct_rentals(film_rentals, "store_id", "film_id")
    film_sales = join_aggregated(
        rental_counts, _get_list_prices(sources["film"]), "film_id"
    )
    managers = sources["staff"].selectExpr(
        "staff_id AS manager_staff_id", "concat(first_name, ' ', last_name) AS manager"
    )
    summary = (
        sources["store"]
        .join(managers, "manager_staff_id", "left")
        .join(
            film_sales.groupBy("store_id").agg(*_sales_aggregates()), "store_id", "left"
        )
        .select(
            "store_id",
            "manager",
            zeroifnull("sale_count").alias("sale_count"),
            zeroifnull("total_sales").cast(MONEY).alias("total_sales"),
        )
    )
    return _export_summary_csv(Store(spark, output)["sales_by_store"], summary)


def monthly_top_categories(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    months: Sequence[str] = ()
) -> DataFrame:
    """Publish each customer's top two categories at the end of every month in which they rented.

    The table is partitioned by month. Pass `months` (e.g. `2024-03`) to overwrite only those partitions.
    """
    build = Campaign(Sources(spark, source))
    table = Store(spark, output)["monthly_top_categories"]
    (film_categories,) = build.keep(build.film_categories)
    snapshots = categories.get_month_end_top_categories(build.rented(), film_categories)
    if not months:
        return table.replace(snapshots, partition_by=["month_start"])
    target_months = create_literal_df(
        spark, [{"month_start": trunc(lit(month), "month")} for month in months]
    )
    return table.upsert(
        snapshots.join(target_months, "month_start", "left_semi").select(
            *snapshots.columns
        ),
        ["month_start"],
        also_remove=target_months,
        partition_by=["month_start"],
    )


def _get_list_prices(film: DataFrame) -> DataFrame:
    return film.groupBy("film_id").agg(F.max("rental_rate").alias("price"))


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("rental_count").alias("sale_count"),
        expr("sum(rental_count * price)").cast(MONEY).alias("total_sales"),
    ]


def _export_summary_csv(table: Table, summary: DataFrame) -> DataFrame:
    """Write a per-category or per-store summary to a single CSV file, sorted by total sales descending."""
    summary = materialize(summary, "sales_summary")
    sorted_summary = summary.coalesce(1).sortWithinPartitions(
        desc("total_sales"), summary.columns[0]
    )
    table.replace(sorted_summary, file_format="csv")
    return summary
