"""Jobs that build and publish the email campaign or its individual stages."""

import hashlib
from collections.abc import Collection
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from matinee.operators.reshape import prepend_literal_columns, union_all
from matinee.plans.campaign import Campaign, StageWriter
from matinee.plans.dialects import DIALECTS, POSTGRES, TSQL, Dialect
from matinee.plans.wording import DEFAULT_BRAND
from matinee.session import run_in_parallel
from matinee.sources.layouts import CAMPAIGN_SOURCES
from matinee.sources.scratch import materialize_compact
from matinee.sources.store import Store
from matinee.sources.tables import Sources

__all__ = [
    "category_insights",
    "category_recommendations",
    "top_actor_counts",
    "actor_recommendations",
    "final_data_asset",
    "final_data_asset_tsql",
    "campaign_build",
    "campaign_build_restart",
]

# Tables published by a build: the campaign table and all inputs to the business question jobs.
CAMPAIGN_TABLES = (
    "catalogue_size",
    "total_counts",
    "top_categories",
    "first_category_insights",
    "second_category_insights",
    "category_recommendations",
    "top_actor_counts",
    "actor_recommendations",
    "final_data_asset",
)

# Stages of a resumable build, in order. Stages within a step are materialized in parallel.
BUILD_STEPS = (
    ("complete_joint_dataset", "category_counts"),
    (
        "total_counts",
        "top_categories",
        "average_category_count",
        "top_category_percentile",
        "first_category_insights",
        "second_category_insights",
        "film_counts",
        "category_film_exclusions",
        "category_recommendations",
    ),
    (
        "actor_joint_dataset",
        "top_actor_counts",
        "actor_film_counts",
        "actor_film_exclusions",
        "actor_recommendations",
        "final_data_asset",
    ),
)
BUILD_STAGES = tuple(name for step in BUILD_STEPS for name in step)
# Intermediate tables that are also persisted so a resumed build does not rescan the rentals.
BUILD_SUPPORT = (
    "linked_rentals",
    "large_accounts",
    "crowded_films",
    "titles",
    "film_categories",
    "actor_names",
    "film_credits",
    "category_ranks",
)


def category_insights(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Publish each customer's top-category percentile and second-category share of rentals."""
    table_names = ("first_category_insights", "second_category_insights")
    build = Campaign(
        Sources(spark, source),
        dialect,
        write=_make_stage_writer(Store(spark, output), table_names),
    )
    build.keep(build.first_category_insights, build.second_category_insights)
    return build.category_insights()


def category_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Publish the three most rented unseen films in each of a customer's top two categories."""
    df = Campaign(Sources(spark, source), dialect).category_recommendations()
    return Store(spark, output)["category_recommendations"].replace(df)


def top_actor_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Publish each customer's favourite actor and their rental count for that actor."""
    df = Campaign(Sources(spark, source), dialect).top_actor_counts()
    return Store(spark, output)["top_actor_counts"].replace(df)


def actor_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = POSTGRES,
) -> DataFrame:
    """Publish three unseen films per favourite actor, excluding those recommended by category."""
    df = Campaign(Sources(spark, source), dialect).actor_recommendations()
    return Store(spark, output)["actor_recommendations"].replace(df)


def final_data_asset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = POSTGRES,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """Build and publish the campaign table and its upstream insight and recommendation tables.

    Each row holds a customer's top two categories, favourite actor, nine recommended titles and
    three insight sentences. A null in a required source column fails the job before anything
    is published.
    """
    sources = Sources(spark, source)
    stage_writer = _make_stage_writer(
        Store(spark, output), CAMPAIGN_TABLES, build=uuid4().hex, dialect=dialect.name
    )
    build = Campaign(sources, dialect, brand, stage_writer)
    run_in_parallel(
        spark,
        partial(sources.check_required, CAMPAIGN_SOURCES.values()),
        build.keep_inputs,
    )
    build.keep(*(getattr(build, name) for name in CAMPAIGN_TABLES))
    return build.final_data_asset()


def final_data_asset_tsql(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """Build and publish the campaign table using the T-SQL dialect."""
    return final_data_asset(spark, source, output, dialect=TSQL, brand=brand)


def load_published_campaign(store: Store) -> Campaign:
    """Load the build from `store`. Raise ValueError unless all tables come from one complete build."""
    tags = [store[name].tags() for name in CAMPAIGN_TABLES]
    if "build" not in tags[0] or any(table_tags != tags[0] for table_tags in tags):
        raise ValueError(
            f"{store.location.path} holds no complete campaign build; build it again"
        )
    return Campaign(
        Sources(store.location.spark, store.location.path),
        DIALECTS[tags[0]["dialect"]],
        kept={name: store[name].read() for name in CAMPAIGN_TABLES},
    )


def campaign_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = POSTGRES,
    brand: str = DEFAULT_BRAND,
    stop_after: int = len(BUILD_STAGES),
) -> DataFrame:
    """Materialize the build's seventeen stages as tables, resuming where an earlier run stopped.

    A stage is reused only if it was fully written with the same sources, dialect and brand.
    Returns one row per stage with its row count and whether it was reused.
    """
    sources = Sources(spark, source)
    store = Store(spark, output)
    fingerprint = _compute_build_fingerprint(sources, dialect, brand)
    requested_stages = BUILD_STAGES[:stop_after]
    table_names = (*requested_stages, *BUILD_SUPPORT)
    reused_stages = {
        name: store[name].read()
        for name in table_names
        if store[name].tags() == {"inputs": fingerprint}
    }

    build = Campaign(
        sources,
        dialect,
        brand,
        _make_stage_writer(store, table_names, inputs=fingerprint),
        reused_stages,
    )
    missing_stages = set(requested_stages) - set(reused_stages)
    if missing_stages and not reused_stages:
        sources.check_required(CAMPAIGN_SOURCES.values())
    if missing_stages:
        build.keep_inputs()
    for step in BUILD_STEPS:
        build.keep(*(getattr(build, name) for name in step if name in requested_stages))

    return union_all(
        prepend_literal_columns(
            build.kept[name].agg(count("*").alias("row_count")),
            stage_no=stage_no,
            stage_name=name,
        ).withColumn("reused", lit(name in reused_stages))
        for stage_no, name in enumerate(requested_stages, start=1)
    )


def campaign_build_restart(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stop a build after the category stages, resume it, and return the resumed run's report."""
    output = Store(spark, output).location.path
    campaign_build(
        spark, source, output, stop_after=BUILD_STAGES.index("actor_joint_dataset")
    )
    return campaign_build(spark, source, output)


def _make_stage_writer(
    store: Store, table_names: Collection[str], **tags: str
) -> StageWriter:
    """Return a writer that publishes stages in `table_names` and writes others to scratch space."""

    def write_stage(df: DataFrame, name: str) -> DataFrame:
        return (
            store[name].replace(df, tags=tags)
            if name in table_names
            else materialize_compact(df, name)
        )

    return write_stage


def _compute_build_fingerprint(sources: Sources, dialect: Dialect, brand: str) -> str:
    parts = [*map(sources.stamp, CAMPAIGN_SOURCES), dialect.name, brand]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()
