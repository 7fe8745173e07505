"""Test that a build's shuffle partition count scales with input size to keep per-task memory bounded."""

import re

import pytest

from matinee.jobs import audits, campaign, questions
from matinee.plans.campaign import Campaign
from matinee.session import SHUFFLE_PARTITIONS_KEY
from matinee.sources.tables import Sources
from tests.compare import rows
from tests.shop import Shop

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def outgrown(configure, monkeypatch, tmp_path) -> str:
    """Write tables with 61 rentals and configure two shuffle partitions with a target of ten rows each."""
    monkeypatch.setattr("matinee.session.ROWS_PER_PARTITION", 10)
    configure(
        {
            SHUFFLE_PARTITIONS_KEY: 2,
            INITIAL_PARTITIONS_KEY: 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    shop = Shop()
    shop.actor(1)
    for film_id, category in enumerate(["Noir", "Farce", "Noir", "Epic"], start=1):
        shop.film(film_id, categories=[category], cast=[1])
    for customer_id in range(19):
        for film_id in (1, 1, 2):
            shop.rent(customer_id, film_id)
    for customer_id, film_id in [(19, 3), (19, 3), (19, 3), (20, 4)]:
        shop.rent(customer_id, film_id)
    return shop.write(tmp_path)


def min_shuffle_partitions(plans: str) -> int:
    return min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", plans)))


def test_actor_recommendations_scales_shuffle_partitions(
    spark, outgrown, written_plans
):
    recommendations_df = campaign.actor_recommendations(spark, outgrown)
    assert min_shuffle_partitions(written_plans()) == 7
    assert rows(
        recommendations_df.filter("customer_id < 19").select("customer_id", "film_id")
    ) == [(n, 4) for n in range(19)]


def test_session_config_is_unchanged_with_enough_partitions(spark, outgrown, configure):
    configure({SHUFFLE_PARTITIONS_KEY: 8})
    spark.conf.unset(INITIAL_PARTITIONS_KEY)
    Campaign(Sources(spark, outgrown)).keep_inputs()
    assert spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None


def test_campaign_dropouts_scales_shuffle_partitions(spark, outgrown, capsys):
    dropouts_df = audits.campaign_dropouts(spark, outgrown)
    dropouts_df.explain("formatted")
    assert min_shuffle_partitions(capsys.readouterr().out) == 7
    assert rows(dropouts_df) == [
        (19, "no_second_category", 3),
        (20, "no_second_category", 1),
    ]


def test_most_common_category_pair_scales_shuffle_partitions(spark, outgrown, capsys):
    pair_df = questions.most_common_category_pair(spark, outgrown)
    pair_df.explain("formatted")
    assert min_shuffle_partitions(capsys.readouterr().out) == 7
    assert rows(pair_df) == [("Noir and Farce", 19)]
