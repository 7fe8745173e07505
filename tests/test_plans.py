"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from matinee.operators import recommend
from matinee.operators.joins import join_aggregated, pairs_in_blocks
from matinee.operators.ranking import top_n_per_group
from matinee.operators.skew import find_skewed_keys, aggregate_top_n, salt_skewed_keys
from matinee.plans.campaign import Campaign
from matinee.plans.history import snapshot_as_of
from matinee.session import ROWS_PER_TASK_KEY
from matinee.sources.scratch import materialize
from matinee.sources.tables import Sources
from tests.brute_force import group_into_sets
from tests.compare import rows

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1}
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark) -> DataFrame:
    return spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


def test_build_stages_do_not_require_small_inputs(spark, small, configure, plan_of):
    configure(NO_BROADCAST_SETTINGS)
    stages = {}

    def capture_stage(df: DataFrame, name: str) -> DataFrame:
        stages[name] = df
        return materialize(df, name)

    build = Campaign(Sources(spark, small), write=capture_stage)
    build.keep(build.final_data_asset)
    plans = {name: plan_of(df) for name, df in stages.items()}
    for name, plan in plans.items():
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python|collect_list", plan
        ), name
    for name in (
        "top_actor_counts",
        "category_recommendations",
        "actor_recommendations",
    ):
        assert re.search(r"dense_rank\(.*, Partial", plans[name]), name
    assert len(re.findall(r"ReadSchema: .*facts_each", plans["top_actor_counts"])) == 1


def test_scans_prune_columns_and_push_down_date_filter(spark, small, plan_of):
    plan = plan_of(
        Campaign(
            snapshot_as_of(Sources(spark, small), "2024-10-01")
        ).actor_film_counts()
    )
    assert "LessThan(rental_date,2024-10-01T00:00)" in plan
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert "title" in read_schemas and not re.search(
        "description|fulltext|customer_id|last_update", read_schemas
    )


def test_hot_key_is_split_when_joined_with_its_aggregate(lopsided, configure, plan_of):
    configure(NO_BROADCAST_SETTINGS | LOW_SKEW_THRESHOLD_SETTINGS)
    joined_df = join_aggregated(lopsided, lopsided.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_film_credits_uses_skew_join_for_hot_actor_key(
    spark, lopsided, configure, plan_of
):
    configure(NO_BROADCAST_SETTINGS | LOW_SKEW_THRESHOLD_SETTINGS)
    film_actor_df = lopsided.toDF("actor_id", "film_id")
    actor_df = spark.range(60_000).selectExpr(
        "id AS actor_id", "'A' AS first_name", "'B' AS last_name"
    )
    sources = Sources(
        spark, "unused", film_actor=film_actor_df, actor=actor_df, film=film_actor_df
    )
    credits_df = Campaign(sources).film_credits()
    assert credits_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(credits_df)


def assert_balanced_partitions(df: DataFrame) -> None:
    sizes = [count for _, count in rows(df.groupBy(spark_partition_id()).count())]
    assert len(sizes) == 16 and max(sizes) < 2 * sum(sizes) / len(sizes)


@pytest.mark.parametrize("list_key", [["shelf"], []])
def test_customers_sharing_a_list_are_evenly_partitioned(spark, configure, list_key):
    configure(
        NO_BROADCAST_SETTINGS
        | LOW_SKEW_THRESHOLD_SETTINGS
        | {"spark.sql.adaptive.enabled": "false"}
    )
    interests_df = spark.range(30_000).selectExpr(
        "id AS customer", "id % 3 AS shelf", "2 AS max_skipped"
    )
    lists_df = materialize(
        spark.range(3000).selectExpr(
            "id AS item", *["id % 3 AS shelf"] * len(list_key)
        ),
        "lists",
    )
    assert_balanced_partitions(
        recommend.candidates(
            interests_df, lists_df, "customer", "item", list_key, ["item"], limit=3
        )
    )


def test_candidates_partition_by_customer_and_short_lists_are_not_split(
    spark, configure, plan_of
):
    configure(NO_BROADCAST_SETTINGS | {ROWS_PER_TASK_KEY: 100})
    interests_df = spark.range(50).selectExpr(
        "id AS customer", "id AS shelf", "1 AS max_skipped"
    )
    lists_df = materialize(
        spark.range(500).selectExpr("id AS item", "id % 50 AS shelf"), "lists"
    )
    excluded_df = spark.range(50).selectExpr("id AS customer", "id AS item")
    recs_df = recommend.recommend_unseen(
        interests_df,
        lists_df,
        excluded_df,
        list_key=["shelf"],
        order=["item"],
        rank_within=["customer"],
        limit=1,
    )
    assert not re.search(
        r"hashpartitioning\((range_no|\w+#\w+, item)", plan_of(recs_df)
    )
    assert rows(recs_df.select("customer", "item")) == [
        (customer, customer + 50) for customer in range(50)
    ]


def test_pairs_from_large_groups_are_evenly_partitioned(spark, configure):
    configure(
        NO_BROADCAST_SETTINGS
        | LOW_SKEW_THRESHOLD_SETTINGS
        | {"spark.sql.adaptive.enabled": "false"}
    )
    members_df = spark.range(1000).selectExpr(
        "if(id < 900, 0, id DIV 2) AS visit", "id AS film"
    )
    pairs_df = pairs_in_blocks(members_df, "visit", "film", block_size=32)
    assert_balanced_partitions(pairs_df)
    normalized_df = pairs_df.selectExpr(
        "least(film, other_film)", "greatest(film, other_film)"
    )
    assert pairs_df.count() == normalized_df.distinct().count() == 900 * 899 // 2 + 50


def test_oversized_keys_are_salted_regardless_of_relative_frequency(spark, configure):
    configure(LOW_SKEW_THRESHOLD_SETTINGS | {ROWS_PER_TASK_KEY: 25})
    key_sql = "CASE WHEN id < 180 THEN -1 WHEN id % 4 = 1 THEN NULL ELSE id DIV 20 END AS owner"
    df = spark.range(200_000).selectExpr(
        key_sql, "id AS film", "id * id % 13 AS item", "id % 3 AS points"
    )
    salted_df = salt_skewed_keys(df, find_skewed_keys(df, "owner"), "owner", by="film")
    partitions = group_into_sets(
        rows(
            salted_df.repartition("owner", "share").select(
                "owner", spark_partition_id()
            )
        )
    )
    assert {
        key for key, partition_ids in partitions.items() if len(partition_ids) > 1
    } == {-1, None}

    totals_df = df.groupBy("owner", "item").agg(F.sum("points").alias("points"))
    order = [desc("points")]
    top_items_df = aggregate_top_n(
        salted_df, "owner", "item", {"points": F.sum}, order, 2
    )
    assert rows(top_items_df) == rows(
        top_n_per_group(totals_df, ["owner"], order, 2, "rank")
    )


@pytest.mark.parametrize("rentals, tasks", [(200, 10), (2000, 100)])
def test_actor_aggregation_partitions_scale_with_rental_count(
    spark, monkeypatch, plan_of, rentals, tasks
):
    monkeypatch.setattr("matinee.session.ROWS_PER_PARTITION", 100, raising=False)
    name_exprs = "'A' AS first_name", "'B' AS last_name"
    cast_df = spark.range(5).selectExpr(
        "0L AS film_id", "id AS actor_id", "id AS inventory_id", *name_exprs
    )
    rental_df = spark.range(rentals).selectExpr(
        "id customer_id", "id rental_id", "id rental_date", "id % 5 inventory_id"
    )
    sources = Sources(
        spark,
        "unused",
        rental=rental_df,
        inventory=cast_df,
        film=cast_df,
        film_actor=cast_df,
        actor=cast_df,
    )
    assert re.search(
        rf"share#\w+, {tasks}\), REPARTITION",
        plan_of(Campaign(sources).top_actor_counts()),
    )
