"""Tests for the ML models, evaluated on held-out data."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, islice

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from matinee.jobs.campaign_sql import LATER_RENTALS, PAST_RENTALS, with_campaign_ctes
from matinee.models.categorizer import film_category_prediction
from matinee.models.lapse import customer_lapse_scores
from matinee.models.segments import customer_taste_segments
from matinee.models.tastes import (
    LIST_LENGTH,
    learned_recommendations,
    learned_similar_films,
)
from matinee.plans.campaign import Campaign
from matinee.plans.facts import get_viewed_pairs
from matinee.plans.history import DEFAULT_CUTOFF, filter_before_cutoff
from matinee.session import ROWS_PER_TASK_KEY
from matinee.sources.store import Store
from matinee.sources.tables import Sources
from tests.brute_force import group_into_sets
from tests.compare import rows, fetch_sql_rows
from tests.shop import Shop, make_dirty_shop


def histories(source: str, rentals: str = "rental") -> dict:
    return group_into_sets(
        fetch_sql_rows(
            source,
            f"""SELECT customer_id, film_id FROM {rentals} JOIN inventory USING (inventory_id)
            WHERE customer_id IS NOT NULL AND film_id IS NOT NULL""",
        )
    )


def collect_ranked_lists(df) -> dict:
    """Collect (key, rank, item, score) rows into a list of items per key, validating the rank order."""
    ranked_lists, last_score = defaultdict(list), {}
    for key, rank, item, score in rows(df):
        assert rank == len(ranked_lists[key]) + 1 and item not in ranked_lists[key]
        assert math.isfinite(score) and score <= last_score.get(key, math.inf)
        ranked_lists[key].append(item)
        last_score[key] = score
    return ranked_lists


def assert_full_unseen_lists(recs: dict, history: dict) -> None:
    films = set().union(*history.values())
    assert set(recs) <= set(history)
    for customer, seen in history.items():
        assert len(recs[customer]) == min(10, len(films) - len(seen))
        assert set(recs[customer]) <= films and seen.isdisjoint(recs[customer])


def test_recommendations_beat_popularity_baseline(spark, medium, output):
    model_recs = collect_ranked_lists(learned_recommendations(spark, medium, output))
    train = histories(medium, PAST_RENTALS)
    holdout = histories(medium, LATER_RENTALS)
    assert_full_unseen_lists(model_recs, train)

    viewer_counts = Counter(film for seen in train.values() for film in seen)
    popular_films = sorted(viewer_counts, key=lambda film: (-viewer_counts[film], film))
    eval_customers = set(train) & set(holdout)
    baseline_recs = {
        c: list(islice((f for f in popular_films if f not in train[c]), 10))
        for c in eval_customers
    }

    def evaluate(recs: dict) -> tuple:
        hits = sum(not holdout[c].isdisjoint(recs[c]) for c in eval_customers)
        return (
            len(eval_customers),
            hits,
            len({film for c in eval_customers for film in recs[c]}),
        )

    store = Store(spark, output)
    metrics = rows(store["recommendation_quality"].read())
    assert metrics == [
        ("baseline", *evaluate(baseline_recs)),
        ("model", *evaluate(model_recs)),
    ]
    assert evaluate(model_recs)[1] >= evaluate(baseline_recs)[1]
    assert evaluate(model_recs)[2] >= 2 * evaluate(baseline_recs)[2]

    user_factors = dict(rows(store["customer_factors"].read()))
    films, item_factors, popularity = map(
        np.array, zip(*rows(store["film_factors"].read()))
    )
    recall_hits = 0
    for customer, seen in train.items():
        ranked = films[
            np.argsort(
                -(item_factors @ user_factors[customer] + popularity / len(train)),
                kind="stable",
            )
        ]
        recall_hits += len(
            set(islice((f for f in ranked if f not in seen), 10))
            & set(model_recs[customer])
        )
    assert len(user_factors) == len(train) and recall_hits >= 0.99 * sum(
        map(len, model_recs.values())
    )


def test_candidate_generation_has_high_recall(spark, small, output):
    actual = set(
        rows(
            learned_recommendations(spark, small, output).select(
                "customer_id", "film_id"
            )
        )
    )
    store = Store(spark, output)
    customers = rows(store["customer_factors"].read().select("customer_id", "factors"))
    films = rows(store["film_factors"].read().select("film_id", "factors", "audience"))
    seen = set(
        rows(
            get_viewed_pairs(
                filter_before_cutoff(
                    Campaign(Sources(spark, small)).rented(), DEFAULT_CUTOFF
                )
            )
        )
    )
    expected = set()
    for customer, user_vector in customers:
        unseen = [film for film in films if (customer, film[0]) not in seen]
        unseen.sort(
            key=lambda film: -np.dot(user_vector, film[1]) - film[2] / len(customers)
        )
        expected |= {(customer, film[0]) for film in unseen[:LIST_LENGTH]}
    assert len(expected & actual) >= 0.98 * len(expected) > 0


def test_recommendations_are_complete_when_hot_keys_are_sharded(
    spark, untidy, configure
):
    configure({ROWS_PER_TASK_KEY: 10})
    recs = collect_ranked_lists(learned_recommendations(spark, untidy))
    assert_full_unseen_lists(recs, histories(untidy, PAST_RENTALS))
    assert any(len(films) < 10 for films in recs.values())


def test_similar_films_share_categories(spark, medium, output):
    neighbours = collect_ranked_lists(learned_similar_films(spark, medium, output))
    viewer_counts = Counter(
        film for seen in histories(medium).values() for film in seen
    )
    eligible = {film for film, count in viewer_counts.items() if count >= 10}
    assert set(neighbours) == eligible
    assert all(
        len(eligible.intersection(n)) == 5 and f not in n for f, n in neighbours.items()
    )

    film_categories = group_into_sets(
        fetch_sql_rows(medium, "SELECT film_id, category_id FROM film_category")
    )

    def compute_match_rate(pairs) -> float:
        return np.mean(
            [
                not film_categories[left].isdisjoint(film_categories[right])
                for left, right in pairs
            ]
        )

    match_rate = compute_match_rate(
        (film, other) for film, others in neighbours.items() for other in others
    )
    assert match_rate >= 5 * compute_match_rate(combinations(eligible, 2))
    metrics = rows(Store(spark, output)["similar_films_quality"].read())
    assert metrics == [(5 * len(eligible), pytest.approx(match_rate))]


def test_all_eligible_films_are_neighbours_in_small_catalogue(spark, tmp_path):
    shop = Shop()
    for film in (1, 2, 3, 4):
        shop.film(film)
    for customer in range(10):
        shop.rent(customer, 1, 2, 3, 3)
    shop.rent(None, *[4] * 12)
    neighbours = collect_ranked_lists(
        learned_similar_films(spark, shop.write(tmp_path))
    )
    assert {film: set(n) for film, n in neighbours.items()} == {
        1: {2, 3},
        2: {1, 3},
        3: {1, 2},
    }


@pytest.mark.parametrize("size", ["small", "medium"])
def test_segments_have_low_within_cluster_variance(spark, output, size, request):
    source = request.getfixturevalue(size)
    assignments = rows(customer_taste_segments(spark, source, output))
    counts = defaultdict(dict)
    for customer, category, count, *_ in fetch_sql_rows(
        source, with_campaign_ctes("FROM tastes")
    ):
        counts[customer][category] = count
    counts.pop(None, None)
    assert {c: total for c, _, total in assignments} == {
        c: sum(n.values()) for c, n in counts.items()
    }

    categories = sorted(set().union(*counts.values()))
    features = np.array(
        [
            [counts[c].get(n, 0) / total for n in categories]
            for c, _, total in assignments
        ]
    )
    segments = np.array([segment for _, segment, _ in assignments])
    assert set(segments) == set(range(8))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(8)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.7 * ((features - features.mean(axis=0)) ** 2).sum()
    )

    for segment, category, customer_count, share in rows(
        Store(spark, output)["segment_profiles"].read()
    ):
        assert customer_count == (segments == segment).sum()
        assert share == pytest.approx(
            centroids[segment, categories.index(category)]
            if category in categories
            else 0
        )


def test_identical_category_proportions_share_a_segment(spark, tmp_path):
    shop = Shop()
    shop.film(1, categories=["Noir"])
    shop.film(2, categories=["Heist"])
    shop.rent(1, 1, 2, 2)
    shop.rent(2, 1, 1, 2, 2, 2, 2)
    shop.rent(3, 1)
    shop.rent(None, 2)
    customer_1, customer_2, customer_3 = rows(
        customer_taste_segments(spark, shop.write(tmp_path))
    )
    assert customer_1[1] == customer_2[1] != customer_3[1]


def test_lapse_scores_meet_auc_and_calibration_thresholds(spark, medium, output):
    scores = rows(customer_lapse_scores(spark, medium, output))
    assert [row[:3] for row in scores] == fetch_sql_rows(
        medium,
        """SELECT customer_id, count(*) FILTER (rental_date < '2024-10-01') AS past,
            count(*) FILTER (rental_date >= '2024-10-01' AND rental_date < '2024-12-30') = 0
        FROM rental WHERE customer_id IS NOT NULL GROUP BY 1 HAVING past > 0 ORDER BY 1""",
    )
    positives = np.array([p for _, _, lapsed, p in scores if lapsed])
    negatives = np.sort([p for _, _, lapsed, p in scores if not lapsed])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    auc = doubled_ranks.mean() / 2 / len(negatives)
    assert auc >= 0.78
    assert abs(np.mean([*positives, *negatives]) - len(positives) / len(scores)) <= 0.1

    report = Store(spark, output)["lapse_quality"].read().first()
    assert report.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert len(PipelineModel.load(report.model).stages) == 2


def test_lapse_scores_do_not_leak_future_data(spark, untidy, tmp_path):
    shop = make_dirty_shop()
    cutoff = datetime(2024, 10, 1)
    past_rentals = [
        row
        for row in shop.rows["rental"]
        if row["rental_date"] and row["rental_date"] < cutoff
    ]
    after_cutoff = cutoff + timedelta(days=5)
    shop.rows["rental"] = [
        row | {"return_date": after_cutoff, "last_update": after_cutoff}
        for row in past_rentals
    ]

    full_scores = rows(customer_lapse_scores(spark, untidy))
    past_only_scores = rows(customer_lapse_scores(spark, shop.write(tmp_path)))
    assert [row[:2] for row in past_only_scores] == [row[:2] for row in full_scores]
    assert [row[3] for row in past_only_scores] == pytest.approx(
        [row[3] for row in full_scores]
    )
    assert len({row[3] for row in full_scores}) > 1


def test_lapse_scores_without_training_data(spark, tmp_path):
    shop, cutoff = Shop(), datetime(2024, 10, 1)
    for customer in (1, 2):
        shop.rent(customer, 1, at=cutoff - timedelta(microseconds=1))
    shop.rent(1, 1, at=cutoff + timedelta(days=90, microseconds=-1))
    shop.rent(2, 1, at=cutoff + timedelta(days=90))
    shop.rent(3, 1, at=cutoff)
    scores = rows(customer_lapse_scores(spark, shop.write(tmp_path)))
    assert scores == [(1, 1, False, 0.5), (2, 1, True, 0.5)]


def test_categories_are_predicted_from_text(spark, medium, output):
    predictions = rows(film_category_prediction(spark, medium, output))
    labels = group_into_sets(
        fetch_sql_rows(
            medium,
            "SELECT film_id, name FROM film_category JOIN category USING (category_id)",
        )
    )
    films = fetch_sql_rows(medium, "SELECT DISTINCT film_id FROM film ORDER BY 1")
    assert [row[:2] for row in predictions] == [
        (film, film in labels) for (film,) in films
    ]
    assert all(0 < confidence <= 1 for *_, confidence in predictions)
    is_correct = [
        category in labels[film]
        for film, labelled, category, _ in predictions
        if labelled
    ]
    assert np.mean(is_correct) >= 0.6

    store = Store(spark, output)
    assert rows(store["category_accuracy"].read()) == [
        (len(is_correct), pytest.approx(np.mean(is_correct)))
    ]
    assert store["category_suggestions"].read().count() == len(predictions) - len(
        is_correct
    )


def test_category_prediction_has_no_label_leakage(spark, tmp_path):
    def predict_with_labels(*labels: str) -> tuple:
        shop = Shop()
        shop.film(0, "ZYX", labels, description="pad " * 5000 + "vault")
        shop.film(1, "NO TEXT", ["Noir"])
        for film in range(2, 40):
            category, text = ("Heist", "the vault") if film % 2 else ("Noir", "the fog")
            shop.film(film, "SOME FILM", [category], description=text)
        source = shop.write(tmp_path / f"labels-{len(labels)}")
        return rows(film_category_prediction(spark, source))[0][2:]

    category, confidence = predict_with_labels()
    assert category == "Heist"
    assert predict_with_labels("Noir", "Puppetry") == (
        category,
        pytest.approx(confidence),
    )


def test_scoring_partitions_scale_with_token_count(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr("matinee.session.ROWS_PER_PARTITION", 20, raising=False)
    shop = Shop()
    for film in range(60):
        shop.film(film, "SOME FILM", ["Noir"], description="the fog")
    assert film_category_prediction(spark, shop.write(tmp_path)).count() == 60
    assert re.search(r"hashpartitioning\(film_id#\w+, 15\)", written_plans())
