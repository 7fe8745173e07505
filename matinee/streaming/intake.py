"""Streaming jobs that deduplicate and validate incoming rentals.

State is stored in the published tables. Each commit is tagged with its batch ID, so a batch
that is replayed after a restart is not counted twice. Without a `feed`, a job replays the
rental history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit

from matinee.operators.joins import cluster_by_key, join_aggregated, key_range_predicate
from matinee.operators.merge import get_latest_records
from matinee.plans.campaign import Campaign
from matinee.plans.history import RENTAL_RECENCY_COLUMNS
from matinee.session import run_in_parallel
from matinee.sources.layouts import RENTAL
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, Table
from matinee.sources.tables import Sources
from matinee.streaming.feed import Feed, accumulate, is_new_batch

__all__ = ["stream_rental_upsert", "stream_key_check"]

_KEY_STATUS = """CASE
    WHEN inventory_id IS NULL THEN 'no_copy'
    WHEN has_film IS NULL THEN 'unknown_copy'
    WHEN NOT has_film THEN 'unknown_film'
    WHEN NOT has_category THEN 'no_category'
    WHEN customer_id IS NULL THEN 'no_customer'
    ELSE 'ok' END AS status"""


def stream_rental_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: Feed | None = None
) -> DataFrame:
    """Upsert the latest record for each rental, handling duplicate and out-of-order updates."""
    store = Store(spark, output)
    feed = feed or Feed.replay(Sources(spark, source), store)
    table = store["live_rentals"]
    missing_id_table = store["live_rentals_without_id"]

    def deduplicate(rentals_df: DataFrame) -> DataFrame:
        return get_latest_records(
            rentals_df,
            "rental_id",
            RENTAL_RECENCY_COLUMNS,
            F.sum("rows_seen").alias("rows_seen"),
        )

    def write_batch(batch_df: DataFrame, number: int) -> None:
        updates_df = batch_df.filter("rental_id IS NOT NULL").withColumn(
            "rows_seen", lit(1)
        )
        run_in_parallel(
            spark,
            partial(accumulate, table, updates_df, ["rental_id"], number, deduplicate),
            partial(
                _append_if_new_batch,
                missing_id_table,
                batch_df.filter("rental_id IS NULL"),
                number,
            ),
        )

    return feed.maintain(table, write_batch)


def stream_key_check(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: Feed | None = None
) -> DataFrame:
    """Count incoming rentals by day and key status, reporting those the campaign would silently drop.

    Valid rows are appended to `clean_rentals`, and invalid rows to `suspect_rentals` with their status.
    """
    sources = Sources(spark, source)
    store = Store(spark, output)
    feed = feed or Feed.replay(sources, store)
    table = store["daily_key_check"]
    key = ["rental_day", "status"]
    valid_table = store["clean_rentals"]
    quarantine_table = store["suspect_rentals"]
    match_flags_df = materialize(
        cluster_by_key(_get_inventory_match_flags(sources), "inventory_id"),
        "copy_links",
    )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*key).agg(F.sum("row_count").alias("row_count"))

    def write_batch(batch_df: DataFrame, number: int) -> None:
        joined_df = batch_df.join(
            match_flags_df.filter(key_range_predicate(batch_df, "inventory_id")),
            "inventory_id",
            "left",
        )
        checked_df = materialize(
            joined_df.selectExpr(*RENTAL.columns, _KEY_STATUS), "checked"
        )
        batch_counts_df = checked_df.selectExpr(
            "date(rental_date) AS rental_day", "status", "1 AS row_count"
        )
        run_in_parallel(
            spark,
            partial(accumulate, table, batch_counts_df, key, number, sum_counts),
            partial(
                _append_if_new_batch,
                valid_table,
                checked_df.filter("status = 'ok'").drop("status"),
                number,
            ),
            partial(
                _append_if_new_batch,
                quarantine_table,
                checked_df.filter("status != 'ok'"),
                number,
            ),
        )

    return feed.maintain(table, write_batch)


def _get_inventory_match_flags(sources: Sources) -> DataFrame:
    """Flag, per inventory ID, whether any of its films is in the catalogue and whether any has a category."""
    categorised_df = (
        Campaign(sources).film_categories().selectExpr("film_id", "true AS categorised")
    )
    film_flags = categorised_df.union(
        sources["film"].selectExpr("film_id", "false")
    ).groupBy("film_id")
    film_flags = film_flags.agg(bool_or("categorised").alias("categorised"))
    return (
        join_aggregated(sources["inventory"], film_flags, "film_id", "left")
        .groupBy("inventory_id")
        .agg(
            expr("any(categorised IS NOT NULL)").alias("has_film"),
            expr("any(categorised IS TRUE)").alias("has_category"),
        )
    )


def _append_if_new_batch(table: Table, rows: DataFrame, number: int) -> None:
    if is_new_batch(table, number):
        table.append(rows, tags={"batch": number})
