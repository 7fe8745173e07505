"""Streaming jobs that maintain customer insights and film rankings.

Running totals are stored in published tables clustered by key, and each batch reads and rewrites only
the affected keys; viewings go to an append-only log. Late rentals are never dropped, so the final tables
do not depend on batch boundaries, arrival order or restarts. The other source tables are read at job
startup. Without a `feed`, a job replays the rental history.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, trunc

from matinee.operators.joins import (
    cluster_by_key,
    key_range_predicate,
    null_safe_semi_join,
    null_safe_anti_join,
)
from matinee.operators.ranking import top_n_per_group
from matinee.operators.skew import find_skewed_keys
from matinee.plans import actors, facts
from matinee.plans.campaign import Campaign
from matinee.plans.categories import TOP_CATEGORIES
from matinee.plans.history import DEFAULT_CUTOFF, snapshot_as_of, filter_from_cutoff
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, Table
from matinee.sources.tables import Sources
from matinee.streaming.feed import Feed, accumulate, is_new_batch

__all__ = [
    "stream_top_categories",
    "stream_favourite_actors",
    "stream_category_recommendations",
    "stream_weekly_top_films",
    "stream_campaign_conversions",
]

CHART_LENGTH = 3
# Once a batch reaches this fraction of the log's row count, it matches too many rows for a semi join to help.
BROAD_BATCH_SHARE = 0.25


def stream_top_categories(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain each customer's top two categories, re-ranking only the customers in each batch."""
    build = Campaign(Sources(spark, source))
    store = Store(spark, output)
    feed = feed or Feed.replay(build.sources, store)
    join_films, (film_categories_df,) = _build_film_lookup(build), build.keep(
        build.film_categories
    )
    table = store["live_top_categories"]
    counts_table = store["live_category_counts"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = _update_running_counts(
            counts_table,
            join_films(batch_df),
            film_categories_df,
            ["customer_id", "category_name"],
            batch_id,
        )
        # A new tie for first place promotes an unchanged third category, so rank all of the customer's counts.
        affected_df = counts_table.matching(changed_df, ["customer_id"])
        order_by = build.dialect.most_rented_first()
        top_df = top_n_per_group(
            affected_df, ["customer_id"], order_by, TOP_CATEGORIES, "category_rank"
        )
        table.upsert(top_df, ["customer_id"])

    return feed.maintain(table, write_batch)


def stream_favourite_actors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain each customer's favourite actor.

    The state is an append-only viewing log, which is smaller than per-actor totals by a factor of the
    cast size. Rankings for the customers in a batch are recomputed from their own viewings.
    """
    build = Campaign(Sources(spark, source))
    store = Store(spark, output)
    table = store["live_favourite_actors"]
    viewing_log = store["live_viewing_log"]
    if table.exists() and not viewing_log.exists():
        raise ValueError(
            f"{store.location.path} has no log of viewings to resume from; replay into a new output"
        )
    feed = feed or Feed.replay(build.sources, store)
    join_films, (credits_df, actor_names_df) = _build_film_lookup(build), build.keep(
        build.film_credits, build.actor_names
    )
    mean_cast_size = actors.estimate_mean_cast_size(credits_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        viewings_df = _append_viewings(
            viewing_log, join_films(batch_df), batch_id
        ).filter(key_range_predicate(batch_df, "customer_id"))
        skewed_keys_df = materialize(
            find_skewed_keys(viewings_df, "customer_id"), "large_accounts"
        )
        row_count = viewings_df.count()
        if batch_df.count() < BROAD_BATCH_SHARE * row_count:
            viewings_df = null_safe_semi_join(viewings_df, batch_df, ["customer_id"])
        top_actors_df = actors.get_top_actors(
            viewings_df,
            skewed_keys_df,
            credits_df,
            build.dialect,
            row_count * mean_cast_size,
        )
        table.upsert(
            actors.favourite_actors(top_actors_df, actor_names_df), ["customer_id"]
        )

    return feed.maintain(table, write_batch).drop("recent_rental_date")


def stream_category_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: Feed | None = None,
) -> DataFrame:
    """Republish the category recommendations after each batch, excluding newly rented films.

    Popularity changes also affect customers with no new rentals, so all recommendations are
    recomputed from a log of per-batch totals by customer and film rather than from raw rentals.
    """
    build = Campaign(Sources(spark, source))
    store = Store(spark, output)
    feed = feed or Feed.replay(build.sources, store)
    join_films = _build_film_lookup(build)
    catalogue = build.share([build.film_categories, build.titles])
    table = store["live_category_recommendations"]
    viewing_log = store["live_viewings"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        viewings_df = _append_viewings(viewing_log, join_films(batch_df), batch_id)
        current_build = Campaign(
            build.sources, kept=catalogue | {"viewings": viewings_df}
        )
        table.replace(current_build.category_recommendations())

    return feed.maintain(table, write_batch)


def stream_weekly_top_films(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain the three most rented films per category and week; late rows update their rental week."""
    build = Campaign(Sources(spark, source))
    store = Store(spark, output)
    feed = feed or Feed.replay(build.sources, store)
    join_films, (film_categories_df,) = _build_film_lookup(build), build.keep(
        build.film_categories
    )
    table = store["weekly_top_films"]
    rentals_table = store["charted_rentals"]
    ranking_key = ["week_start", "category_name"]
    count_key = ["week_start", "film_id"]

    def write_batch(batch_df: DataFrame, _: int) -> None:
        week_start = trunc(col("rental_date").cast("date"), "week").alias("week_start")
        rentals_df = _merge_distinct_rows(
            rentals_table,
            join_films(batch_df).select(week_start, "film_id", "rental_id").dropna(),
            count_key,
        )
        counts_df = rentals_df.groupBy(*count_key).agg(count("*").alias("rental_count"))
        changed_df = counts_df.join(film_categories_df, "film_id").select(
            *ranking_key, "film_id", "rental_count"
        )
        candidates_df = _get_top_rank_candidates(
            table, changed_df, ranking_key, [*ranking_key, "film_id"]
        )
        order_by = [desc("rental_count"), "film_id"]
        table.upsert(
            top_n_per_group(
                candidates_df, ranking_key, order_by, CHART_LENGTH, "film_rank"
            ),
            ranking_key,
        )

    return feed.maintain(table, write_batch)


def stream_campaign_conversions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: Feed | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Detect customers who rent a film recommended to them by the campaign sent at `cutoff`.

    The offers are stored before the first batch and stay the same across restarts.
    """
    sources = Sources(spark, source)
    store = Store(spark, output)
    feed = feed or Feed.replay(sources, store)
    build = Campaign(snapshot_as_of(sources, cutoff))
    join_films = _build_film_lookup(build)
    key = ["customer_id", "film_id"]
    table = store["conversions"]
    offers_table = store["sent_offers"]
    rentals_table = store["converting_rentals"]
    if not offers_table.exists():
        offer_source_expr = (
            "if(category_rank IS NULL, 'actor', 'category') AS offer_source"
        )
        offers_table.upsert(
            build.offers().selectExpr(*key, offer_source_expr).distinct(), key
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        post_cutoff_df = materialize(
            join_films(filter_from_cutoff(batch_df, cutoff)).drop("weight"),
            "later_rentals",
        )
        matched_df = _merge_distinct_rows(
            rentals_table,
            post_cutoff_df.join(offers_table.matching(post_cutoff_df, key), key),
            key,
        )
        conversions_df = matched_df.groupBy(*key, "offer_source").agg(
            F.min("rental_date").alias("first_rental_date"),
            count_distinct("rental_id").alias("rental_count"),
        )
        table.upsert(conversions_df, key)

    return feed.maintain(table, write_batch)


def _build_film_lookup(build: Campaign) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a batch to its films, pruning the inventory scan by key range."""
    inventory_df = materialize(cluster_by_key(build.copies(), "inventory_id"), "copies")
    return lambda batch_df: facts.join_rentals_to_films(
        batch_df, inventory_df.filter(key_range_predicate(batch_df, "inventory_id"))
    )


def _append_viewings(
    viewing_log: Table, rentals_df: DataFrame, batch_id: int
) -> DataFrame:
    """Idempotently append a batch's viewings and return the full log: one row per customer, film and batch."""
    if is_new_batch(viewing_log, batch_id):
        viewing_log.append(
            facts.viewings(rentals_df).sortWithinPartitions("customer_id"),
            tags={"batch": batch_id},
        )
    return viewing_log.read()


def _update_running_counts(
    counts_table: Table,
    rentals_df: DataFrame,
    links: DataFrame,
    key: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Aggregate a batch's facts, add them to `counts_table` and return the batch's aggregates."""
    batch_counts_df = materialize(
        facts.aggregate_facts(rentals_df, links, key), "batch_counts"
    )
    accumulate(
        counts_table,
        batch_counts_df,
        key,
        batch_id,
        partial(facts.total_facts, key=key),
    )
    return batch_counts_df


def _merge_distinct_rows(
    table: Table, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Deduplicate and idempotently upsert `rows`, then return all stored rows matching their keys."""
    rows = materialize(rows.distinct(), "distinct_rows")
    table.upsert(rows, rows.columns)
    return table.matching(rows, key)


def _get_top_rank_candidates(
    top_n_table: Table, changed_df: DataFrame, group: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return the changed rows plus their groups' previous top rows. Counts only increase, so no others qualify."""
    if not top_n_table.exists():
        return changed_df
    changed_df = materialize(changed_df, "changed")
    unchanged_df = null_safe_anti_join(
        top_n_table.matching(changed_df, group), changed_df, key
    )
    return changed_df.unionByName(unchanged_df.select(*changed_df.columns))
