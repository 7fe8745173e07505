"""Data quality checks to run on the source tables before building from them.

The sources have no key constraints, so only the data can show whether a join drops or duplicates rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from matinee.operators import profile
from matinee.operators.reshape import (
    create_literal_df,
    prepend_literal_columns,
    union_all,
)
from matinee.session import (
    NARROW_ROW_SETTINGS,
    SHUFFLE_PARTITIONS_KEY,
    estimate_num_partitions,
    using_settings,
)
from matinee.sources.layouts import CAMPAIGN_SOURCES
from matinee.sources.scratch import materialize
from matinee.sources.store import Store
from matinee.sources.tables import Sources

__all__ = [
    "join_key_profile",
    "key_row_distribution",
    "join_assumptions",
    "orphan_keys",
    "rentals_per_copy_histogram",
    "copies_per_film_histogram",
    "films_per_category_histogram",
    "dimension_key_uniqueness",
    "join_step_audit",
    "source_column_profile",
]


class JoinSpec(NamedTuple):
    """Two source tables that the campaign joins, and their join key."""

    left_table: str
    right_table: str
    key_column: str


LINKS = (
    JoinSpec("rental", "inventory", "inventory_id"),
    JoinSpec("inventory", "film", "film_id"),
    JoinSpec("film_category", "film", "film_id"),
    JoinSpec("film_category", "category", "category_id"),
    JoinSpec("film_actor", "film", "film_id"),
    JoinSpec("film_actor", "actor", "actor_id"),
)

# Expected primary key of each referenced table.
OWN_KEYS = {spec.right_table: spec.key_column for spec in LINKS}


def join_key_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the key overlap and rows-per-key distribution for each join."""
    histograms_df = materialize(
        _build_join_histograms(Sources(spark, source)), "link_shapes"
    )
    overlap_df, _ = Store(spark, output).publish(
        key_overlap=profile.summarize_key_overlap(histograms_df, JoinSpec._fields),
        key_row_distribution=profile.row_distribution(histograms_df, JoinSpec._fields),
    )
    return overlap_df


def key_row_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of rows per key on each side of each join."""
    return profile.row_distribution(
        _build_join_histograms(Sources(spark, source)), JoinSpec._fields
    )


def join_assumptions(spark: SparkSession, source: str) -> DataFrame:
    """Check the referential integrity and key uniqueness assumptions of each join.

    An inner join drops no left rows if `left_keys_all_match` holds, and duplicates none if
    `right_key_unique` holds. The other two assumptions give the same guarantees for right rows.
    """
    return profile.count_violations(
        _build_join_histograms(Sources(spark, source)), JoinSpec._fields
    )


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return keys found on only one side of a join: orphaned foreign keys and unreferenced primary keys."""
    sources = Sources(spark, source)
    return union_all(
        prepend_literal_columns(
            profile.find_orphan_keys(_count_rows_per_key(sources, spec)),
            **spec._asdict()
        )
        for spec in LINKS
    )


def rentals_per_copy_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of rental rows per inventory copy."""
    rental_df = Sources(spark, source)["rental"]
    return profile.key_multiplicity(rental_df, "inventory_id", rentals=count("*")).drop(
        "measure"
    )


def copies_per_film_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of copies per film, with and without duplicate inventory rows."""
    return profile.key_multiplicity(
        Sources(spark, source)["inventory"],
        "film_id",
        distinct_copies=count_distinct("inventory_id"),
        copy_rows=count("inventory_id"),
    )


def films_per_category_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of films per category, with and without duplicate rows."""
    return profile.key_multiplicity(
        Sources(spark, source)["film_category"],
        "category_id",
        film_rows=count("*"),
        distinct_films=count_distinct("film_id"),
    )


def dimension_key_uniqueness(spark: SparkSession, source: str) -> DataFrame:
    """Check each dimension table for duplicate keys, and whether the duplicate rows conflict."""
    sources = Sources(spark, source)
    return union_all(
        prepend_literal_columns(
            profile.key_uniqueness(sources[table], key), table_name=table
        )
        for table, key in OWN_KEYS.items()
    )


def join_step_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report row loss and fan-out at each join from rentals to the category and actor facts."""
    sources = Sources(spark, source)
    counts_by_copy_df = (
        sources["rental"].groupBy("inventory_id").agg(count("*").alias("rows"))
    )
    inventory_step = profile.JoinStep(
        materialize(counts_by_copy_df, "by_copy"), sources["inventory"], "inventory_id"
    )
    counts_by_film_df = materialize(inventory_step.leaving("film_id"), "by_film")
    film_step = profile.JoinStep(counts_by_film_df, sources["film"], "film_id")

    audits = []
    for dimension, bridge_table in {
        "category": "film_category",
        "actor": "film_actor",
    }.items():
        bridge_step = profile.JoinStep(
            film_step.leaving("film_id"), sources[bridge_table], "film_id"
        )
        dimension_step = profile.JoinStep(
            bridge_step.leaving(OWN_KEYS[dimension]),
            sources[dimension],
            OWN_KEYS[dimension],
        )
        steps = {
            "inventory": inventory_step,
            "film": film_step,
            bridge_table: bridge_step,
            dimension: dimension_step,
        }
        for step_no, (table, step) in enumerate(steps.items(), start=1):
            audits.append(
                prepend_literal_columns(
                    step.audit(), path_name=dimension, step_no=step_no, table_name=table
                )
            )
    return union_all(audits)


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the null count, distinct count and top value frequency for every source column."""
    sources = Sources(spark, source)
    value_counts = [
        prepend_literal_columns(profile.value_counts(sources[table]), table_name=table)
        for table in CAMPAIGN_SOURCES
    ]
    placeholder_rows = [
        {"table_name": table, "column_name": column, "is_null": True, "rows": 0}
        for table, schema in CAMPAIGN_SOURCES.items()
        for column in schema.columns
    ]
    value_counts.append(create_literal_df(spark, placeholder_rows))
    num_partitions = estimate_num_partitions(
        spark, max(sources[table].count() for table in CAMPAIGN_SOURCES)
    )
    with using_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: num_partitions} | NARROW_ROW_SETTINGS
    ):
        return materialize(
            profile.profile_columns(
                union_all(value_counts), ["table_name", "column_name"]
            ),
            "profile",
        )


def _count_rows_per_key(sources: Sources, spec: JoinSpec) -> DataFrame:
    return profile.count_rows_per_key(
        sources[spec.left_table], sources[spec.right_table], spec.key_column
    )


def _build_join_histograms(sources: Sources) -> DataFrame:
    """Build a key histogram per join, plus a zero-count row so joins of empty tables are still reported."""
    histograms = [
        prepend_literal_columns(
            profile.join_key_histogram(_count_rows_per_key(sources, spec)),
            **spec._asdict()
        )
        for spec in LINKS
    ]
    placeholder_rows = [
        spec._asdict() | {"left_rows": 0, "right_rows": 0, "key_count": 0}
        for spec in LINKS
    ]
    return union_all([*histograms, create_literal_df(sources.spark, placeholder_rows)])
