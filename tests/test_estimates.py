"""Tests that compare approximate results with exact results."""

from collections import defaultdict

import pytest

from matinee.jobs import estimates
from matinee.jobs.campaign_sql import with_campaign_ctes
from matinee.jobs.profiling_sql import JOIN_KEY_PROFILE
from matinee.jobs.recommendations_sql import VIEWED
from tests import brute_force
from tests.compare import rows, fetch_sql_rows
from tests.shop import NOON, Shop


@pytest.fixture(scope="module")
def crowd(tmp_path_factory) -> str:
    """Write a dataset with more distinct customer and inventory IDs than any sketch can count exactly."""
    shop = Shop()
    shop.actor(1)
    shop.film(1, categories=["Noir"], cast=[1])
    for i in range(2, 60_000):
        shop.add("inventory", inventory_id=i, film_id=1)
        customer = 0 if i % 3 == 0 else -1 if i % 64 == 1 else i
        shop.rent(customer, i + 15_000, at=NOON.replace(month=1 + i % 2))
    return shop.write(tmp_path_factory.mktemp("crowd"))


@pytest.fixture(params=["untidy", "crowd", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(
    estimated: list[tuple], exact: list[tuple], num_exact_columns: int
) -> None:
    assert [row[:num_exact_columns] for row in estimated] == [
        row[:num_exact_columns] for row in exact
    ]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[num_exact_columns:] == pytest.approx(
            exact_row[num_exact_columns:], rel=0.04
        )


def test_category_reach(spark, source):
    exact_sql = with_campaign_ctes("""
        SELECT category_name, month_start, count(*) FILTER (rental_date >= month_start),
            count(DISTINCT customer_id) FILTER (rental_date >= month_start) AS in_month,
            count(DISTINCT customer_id)
        FROM facts JOIN (
            SELECT DISTINCT category_name, date_trunc('month', rental_date)::DATE AS month_start
            FROM facts) USING (category_name)
        WHERE customer_id IS NOT NULL AND rental_date < month_start + INTERVAL 1 MONTH
        GROUP BY ALL HAVING in_month > 0 ORDER BY ALL""")
    assert_close(
        rows(estimates.approx_category_reach(spark, source)),
        fetch_sql_rows(source, exact_sql),
        3,
    )


def test_actor_audience(spark, source):
    exact_sql = with_campaign_ctes("""
        SELECT actor_id, count(*), count(DISTINCT customer_id), count(DISTINCT rental_id)
        FROM cast_facts GROUP BY ALL ORDER BY ALL""")
    assert_close(
        rows(estimates.approx_actor_audience(spark, source)),
        fetch_sql_rows(source, exact_sql),
        2,
    )


def test_actor_audience_is_zero_when_all_customers_are_null(spark, tmp_path):
    shop = Shop()
    shop.actor(1)
    shop.film(1, cast=[1])
    shop.rent(None, 1, rental_id=None)
    assert rows(estimates.approx_actor_audience(spark, shop.write(tmp_path))) == [
        (1, 1, 0, 0)
    ]


def test_key_overlap(spark, source):
    exact_sql = f"""SELECT left_table, right_table, key_column, left_keys, right_keys, shared_keys
        FROM ({JOIN_KEY_PROFILE}) ORDER BY ALL"""
    estimated = rows(estimates.approx_key_overlap(spark, source))
    assert_close(estimated, fetch_sql_rows(source, exact_sql), 3)
    assert all(shared <= min(left, right) for *_, left, right, shared in estimated)


def test_category_thresholds(spark, source):
    counts = defaultdict(list)
    for customer, category, count, *_ in fetch_sql_rows(
        source, with_campaign_ctes("FROM tastes")
    ):
        if customer is not None:
            counts[category].append(count)
    thresholds = rows(estimates.approx_category_thresholds(spark, source))
    assert [row[:2] for row in thresholds] == [
        (c, p) for c in sorted(counts) for p in (50, 80, 90, 99)
    ]
    for category, percentile, threshold, num_customers in thresholds:
        assert num_customers == len(counts[category]) and threshold in counts[category]
        assert (
            100 * sum(count < threshold for count in counts[category])
            <= (percentile + 0.5) * num_customers
        )
        assert (
            100 * sum(count <= threshold for count in counts[category])
            >= (percentile - 0.5) * num_customers
        )


def test_hot_keys(spark, source):
    reported = rows(estimates.approx_hot_keys(spark, source))
    for table, column in estimates.WATCHED_KEYS:
        counts = dict(
            fetch_sql_rows(source, f"SELECT {column}, count(*) FROM {table} GROUP BY 1")
        )
        counts.pop(None, None)
        total = sum(counts.values())
        hot_keys = [row[2:] for row in reported if row[:2] == (table, column)]
        assert {key for key, *_ in hot_keys} >= {
            key for key, n in counts.items() if n >= total / 100
        }
        for key, estimate, reported_total in hot_keys:
            assert reported_total == total and counts[key] >= total / 200
            assert abs(estimate - counts[key]) <= total / 200


@pytest.mark.parametrize("size", ["untidy", "medium"])
def test_similar_customers(spark, size, request):
    source = request.getfixturevalue(size)
    expected = brute_force.similar_sets(fetch_sql_rows(source, f"FROM {VIEWED}"))
    actual = rows(estimates.approx_similar_customers(spark, source))
    assert set(actual) <= set(expected) and len(actual) == len(
        set(actual)
    ) >= 0.98 * len(expected)
