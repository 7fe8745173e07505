"""Tests that a full build joins rentals to categories and credits once, with minimal shuffling."""

import re

import pytest

from matinee.jobs import campaign_sql
from matinee.operators import recommend
from matinee.plans.campaign import Campaign, build_both_dialects
from matinee.session import ROWS_PER_TASK_KEY
from matinee.sources.scratch import materialize
from matinee.sources.tables import Sources
from tests.compare import assert_matches_sql, rows
from tests.shop import Shop


def test_downstream_stages_do_not_shuffle_rentals_by_film(
    spark, untidy, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    build = Campaign(Sources(spark, untidy))
    build.keep_inputs()
    for stage in (
        build.category_counts,
        build.top_actor_counts,
        build.category_film_exclusions,
    ):
        stage().explain()
        assert not re.search(
            r"hashpartitioning\(film_id", capsys.readouterr().out
        ), stage.__name__


def test_high_fanout_films_and_skewed_customers_are_fully_counted(
    spark, untidy, configure, monkeypatch
):
    configure({ROWS_PER_TASK_KEY: 100})
    monkeypatch.setattr("matinee.plans.facts.CARRIED_LINKS", 2)
    build = Campaign(Sources(spark, untidy))
    assert_matches_sql(build.final_data_asset(), untidy, campaign_sql.FINAL_DATA_ASSET)
    assert not build.crowded_films().isEmpty() and not build.large_accounts().isEmpty()
    assert rows(
        build.linked_rentals().selectExpr("max(size(categories) + size(credits))")
    ) == [(2,)]


def test_candidates_for_unskewed_list_stay_in_one_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    interests = spark.range(1000).selectExpr(
        "id AS customer", "id % 100 AS shelf", "0 AS max_skipped"
    )
    item_lists = materialize(
        spark.range(500).selectExpr("id AS item", "id % 100 AS shelf"), "lists"
    )
    candidates = recommend.candidates(
        interests, item_lists, "customer", "item", ["shelf"], ["item"], limit=3
    )
    partition_assignments = rows(candidates.selectExpr("shelf", "spark_partition_id()"))
    assert (len(partition_assignments), len(set(partition_assignments))) == (3000, 100)


@pytest.mark.parametrize(
    "tied, stage", [("categories", "category_ranks"), ("cast", "top_actor_counts")]
)
def test_second_dialect_reranks_only_customers_with_null_dates_in_top_ranks(
    spark, tmp_path, tied, stage
):
    shop = Shop()
    for i, name in enumerate(["Noir", "Farce"], start=1):
        shop.actor(i)
        overrides = {"categories": [name], "cast": [i]}
        shop.film(i, **{"categories": ["Noir"], "cast": [1], tied: overrides[tied]})
    shop.rent(1, 1)
    shop.rent(2, 1)
    shop.rent(2, 2, at=None)
    postgres, tsql = (
        build.kept[stage]
        for build in build_both_dialects(Sources(spark, shop.write(tmp_path)))
    )

    reranked = spark.read.parquet(*set(tsql.inputFiles()) - set(postgres.inputFiles()))
    assert set(rows(reranked.select("customer_id"))) == {(2,)}
    assert {customer for customer, *_ in set(rows(postgres)) ^ set(rows(tsql))} == {2}
