"""Jobs that update a stored table incrementally instead of rebuilding it.

Every merge is idempotent and writes only the changes, in a single atomic commit.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from matinee.jobs.ingest import read_delivery
from matinee.operators.merge import compare_groups, find_upserts, get_latest_records
from matinee.operators.reshape import prepend_literal_columns
from matinee.plans import facts
from matinee.plans.campaign import Campaign
from matinee.plans.dialects import POSTGRES, Dialect
from matinee.plans.history import (
    DEFAULT_CUTOFF,
    RENTAL_RECENCY_COLUMNS,
    snapshot_as_of,
    timestamp_ntz_literal,
)
from matinee.plans.wording import DEFAULT_BRAND
from matinee.session import run_in_parallel
from matinee.sources.layouts import RENTAL
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, Table
from matinee.sources.tables import Sources

__all__ = [
    "rental_delivery_upsert",
    "category_counts_incremental",
    "campaign_refresh_merge",
]

# `last_update` boundaries used to split rentals into batches.
DEFAULT_BATCH_STARTS = ("2024-07-01", "2024-10-01")


class ChangedHistoryError(ValueError):
    """Raised when rentals were added, changed or removed in an already merged period."""


def rental_delivery_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming rental records into `current_rental`, which has one row per rental.

    The first run initializes the table from the rental history. An incoming record replaces a stored
    one only if it is strictly newer. Returns the table with each row's `merge_action` for this run.
    """
    sources = Sources(spark, source)
    store = Store(spark, output)
    target = store["current_rental"]

    def read_or_create_target() -> DataFrame:
        return (
            target.read()
            if target.exists()
            else target.replace(_current(sources["rental"]))
        )

    existing_df, delivery = run_in_parallel(
        spark, read_or_create_target, partial(read_delivery, sources, [RENTAL])
    )
    incoming_df = delivery.rows(RENTAL)
    combined_df = prepend_literal_columns(sources["rental"], origin="history").union(
        prepend_literal_columns(incoming_df, origin="delivery")
    )
    changes_df, _, _ = store.publish(
        rental_changes=find_upserts(
            existing_df, _current(incoming_df), "rental_id", RENTAL_RECENCY_COLUMNS
        ),
        rental_quarantine=delivery.rejected,
        rentals_without_id=combined_df.filter("rental_id IS NULL"),
    )
    merged_df = target.upsert(changes_df.drop("merge_action"), ["rental_id"])
    actions_df = merged_df.join(
        changes_df.select("rental_id", "merge_action"), "rental_id", "left"
    )
    return actions_df.fillna({"merge_action": "unchanged"})


def _current(rentals: DataFrame) -> DataFrame:
    return get_latest_records(
        rentals.filter("rental_id IS NOT NULL"), "rental_id", RENTAL_RECENCY_COLUMNS
    )


def category_counts_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch_starts: Sequence[str] = DEFAULT_BATCH_STARTS,
) -> DataFrame:
    """Incrementally update rental counts per customer and category, one batch at a time.

    Each commit records its maximum `last_update` as a watermark, and only later rows are merged, so a
    run can be interrupted, repeated, or given new rentals and different `batch_starts`. Raises
    ChangedHistoryError if the rows up to the watermark differ from those that were merged.
    """
    build = Campaign(Sources(spark, source))
    table = Store(spark, output)["running_category_counts"]
    rental_df = build.sources["rental"]
    if (
        table.exists()
        and _advance_progress(rental_df.filter(_is_merged(table))) != table.tags()
    ):
        raise ChangedHistoryError(
            f"the rentals up to {table.tags()['merged_until']} have changed; build into a new output"
        )
    copies_df, film_categories_df = build.keep(build.copies, build.film_categories)
    for batch_no, condition in enumerate(_batch_conditions(batch_starts), start=1):
        batch_df = rental_df.filter(condition & ~_is_merged(table))
        progress = table.tags()
        new_progress = _advance_progress(batch_df, **progress)
        if new_progress != progress:
            _merge_category_counts(
                table,
                facts.join_rentals_to_films(batch_df, copies_df),
                film_categories_df,
                batch_no,
                new_progress,
            )
    return table.read()


def _is_merged(table: Table) -> Column:
    if not table.exists():
        return lit(False)
    last_update = col("last_update")
    watermark = table.tags()["merged_until"]
    return (
        last_update.isNull() | (last_update <= timestamp_ntz_literal(watermark))
        if watermark
        else last_update.isNull()
    )


def _advance_progress(
    rentals: DataFrame, merged_until: str | None = None, checksum: int = 0
) -> dict:
    """Return the watermark and checksum updated with these newer rentals.

    The checksum is additive, so it does not depend on how the rows are batched.
    """
    row_hash = xxhash64("customer_id", "inventory_id", "rental_date").cast(
        "decimal(28, 0)"
    )
    batch_watermark, batch_checksum = rentals.agg(
        F.max("last_update").cast("string"), F.sum(row_hash)
    ).first()
    return {
        "merged_until": batch_watermark or merged_until,
        "checksum": checksum + int(batch_checksum or 0),
    }


def _merge_category_counts(
    table: Table, rental_films_df: DataFrame, links: DataFrame, batch: int, tags: dict
) -> None:
    merge_keys = ["customer_id", "category_name"]
    counts_df = facts.aggregate_facts(rental_films_df, links, merge_keys)
    if table.exists():
        batch_counts_df = materialize(counts_df, "batch_counts")
        counts_df = facts.total_facts(
            batch_counts_df.unionByName(
                table.matching(batch_counts_df, merge_keys).drop("last_batch")
            ),
            merge_keys,
        )
    table.upsert(counts_df.withColumn("last_batch", lit(batch)), merge_keys, tags=tags)


def _batch_conditions(starts: Sequence[str]) -> list[Column]:
    """Return `last_update` range filters that cover every row exactly once; nulls go in the first batch."""
    if not starts:
        return [lit(True)]
    last_update = col("last_update")
    bounds = [timestamp_ntz_literal(start) for start in sorted(starts)]
    return [
        last_update.isNull() | (last_update < bounds[0]),
        *(
            (last_update >= start) & (last_update < end)
            for start, end in pairwise(bounds)
        ),
        last_update >= bounds[-1],
    ]


def campaign_refresh_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = POSTGRES,
    brand: str = DEFAULT_BRAND,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Refresh the stored `campaign` table and return the merge action for each customer.

    The first run initializes the table from a snapshot of the campaign as of `cutoff`.
    """
    store = Store(spark, output)
    table = store["campaign"]
    build = Campaign(Sources(spark, source), dialect, brand)
    shared_stages = build.share([build.copies, *build.catalogue_stages()])

    def read_or_create_table() -> DataFrame:
        if table.exists():
            return table.read()
        snapshot_build = Campaign(
            snapshot_as_of(build.sources, cutoff), dialect, brand, kept=shared_stages
        )
        return table.replace(snapshot_build.final_data_asset())

    existing_df, (new_df,) = run_in_parallel(
        spark, read_or_create_table, partial(build.keep, build.final_data_asset)
    )
    changes_df = store["campaign_changes"].replace(
        compare_groups(existing_df, new_df, "customer_id")
    )
    apply_campaign_changes(table, new_df, changes_df)
    return changes_df


def apply_campaign_changes(
    table: Table, new_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Replace each changed customer's rows with those in `new_df`, or delete them if it has none."""
    changed_keys_df = changes_df.filter("merge_action != 'unchanged'").select(
        "customer_id"
    )
    upserts_df = new_df.join(changed_keys_df, "customer_id", "left_semi")
    return table.upsert(upserts_df, ["customer_id"], also_remove=changed_keys_df)
