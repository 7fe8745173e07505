"""Compare operators with brute-force references, on skewed input and on both sides of each size threshold."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc

from matinee.operators import baskets, factors, graph, neighbours, similarity
from matinee.operators.allocation import allocate_by_priority
from matinee.operators.merge import compare_groups, find_upserts, get_latest_records
from matinee.operators.ranking import add_running_counts, top_n_per_group
from matinee.operators.recommend import recommend_unseen
from matinee.session import ROWS_PER_TASK_KEY
from matinee.sources.scratch import materialize
from tests import brute_force
from tests.compare import rows

BIG = 2**60


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


@pytest.fixture
def stored(spark):
    def create_materialized_df(data, *columns: str):
        schema = ", ".join(f"`{name}` bigint" for name in columns)
        return materialize(spark.createDataFrame(list(data), schema), "test_rows")

    return create_materialized_df


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("group", [["key"], []])
def test_running_counts_accumulate_across_range_partitions(
    stored, rng, configure, many_partitions, group
):
    configure({ROWS_PER_TASK_KEY: 10, "spark.sql.shuffle.partitions": 9})
    data = [
        (rng.choice([None, None, 1, 1, 1, n]), rng.randrange(40), n % 3)
        for n in range(600)
    ]
    df = stored(data, "key", "score", "amount")
    order = [desc("score")]
    window_exprs = {"place": dense_rank(), "total": F.sum("amount")}
    window = Window.partitionBy(*group).orderBy(*order)
    expected_df = df.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )
    assert rows(add_running_counts(df, group, order, **window_exprs)) == rows(
        expected_df
    )


@pytest.mark.parametrize(
    "rows_per_task, hinted", [(10, True), (10_000, True), (10_000, False)]
)
def test_candidate_pruning_preserves_results(
    stored, rng, configure, many_partitions, rows_per_task, hinted
):
    configure({ROWS_PER_TASK_KEY: rows_per_task})
    items = [*range(700), *[0] * 300, *range(0, 700, 3)]
    entries = [(min(item % 5, 2), item, rng.randrange(2000)) for item in items]
    ranked_items = list(
        dict.fromkeys(entry[:2] for entry in sorted(entries, key=lambda e: -e[2]))
    )
    seen = {customer: ranked_items[: 7 * customer] for customer in range(101)}
    interests = [
        (customer, list_id, sum(seen_list_id == list_id for seen_list_id, _ in history))
        for customer, history in [*seen.items(), (None, [])]
        for list_id in rng.sample(range(4), 2)
    ]
    interests = stored(
        interests, "customer", "shelf", "max_skipped" if hinted else "unused"
    )
    lists_df = stored(entries, "shelf", "item", "score")
    seen_pairs = [
        (customer, item) for customer, history in seen.items() for _, item in history
    ]
    excluded_df = stored([*seen_pairs, (None, ranked_items[0][1])], "customer", "item")

    order = [desc("score")]
    output_cols = ["customer", "item", "score", "reco_rank"]
    unpruned_df = interests.join(lists_df, "shelf").join(
        excluded_df, excluded_df.columns, "left_anti"
    )
    actual_df = recommend_unseen(
        interests,
        lists_df,
        excluded_df,
        list_key=["shelf"],
        order=order,
        rank_within=["customer"],
        limit=3,
    )
    expected_df = top_n_per_group(unpruned_df, ["customer"], order, 3, "reco_rank")
    assert rows(actual_df.select(*output_cols)) == rows(
        expected_df.select(*output_cols)
    )


@pytest.mark.parametrize("large_baskets", [0, 1, 4, 20])
def test_cooccurrence_counts_are_exact_with_large_baskets(stored, rng, large_baskets):
    basket_items = {
        (basket, int(90 * rng.random() ** 2)) for basket in range(150) for _ in range(3)
    }
    for basket in range(large_baskets):
        basket_items |= {
            (BIG + basket, item)
            for item in rng.sample(range(160), 3 * baskets.MAX_SMALL_BASKET_SIZE)
        }
    actual_df = baskets.find_top_cooccurrences(
        stored(basket_items, "basket", "item"), ["basket"], min_shared=2, limit=5
    )
    assert [row[:4] for row in rows(actual_df)] == brute_force.rank_cooccurring_items(
        basket_items, 2, 5
    )


def generate_rental_histories(rng: random.Random) -> set[tuple]:
    """Generate histories with near and exact duplicates, two very long outliers and one film common to all."""
    histories = [
        set(range(1000, 3000)),
        set(range(1400, 3300)),
        *[{1, 2, 3, 4}] * 12,
        *[{7, 8}] * 2,
    ]
    for _ in range(120):
        history = rng.sample(range(300), rng.randint(4, 30))
        histories += [
            set(history),
            set(history[len(history) // rng.randint(2, 6) :] + [rng.randrange(300)]),
        ]
    return {
        (BIG - owner, item)
        for owner, items in enumerate(histories)
        for item in items | {0}
    }


@pytest.mark.parametrize("sets_per_block", [1, similarity.SETS_PER_BLOCK])
def test_similar_set_search_has_high_recall(
    stored, rng, configure, monkeypatch, sets_per_block
):
    configure({ROWS_PER_TASK_KEY: 100})
    monkeypatch.setattr(similarity, "SETS_PER_BLOCK", sets_per_block)
    members = generate_rental_histories(rng)
    actual = similarity.find_similar_sets(
        stored(members, "owner", "item"), threshold=Fraction(3, 5), min_size=5
    )
    actual = rows(actual)
    expected = brute_force.similar_sets(members)
    assert set(actual) <= set(expected)
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected)


def test_sets_with_no_shared_lsh_band_are_pruned_before_pairing(stored, monkeypatch):
    inputs, original = [], similarity.pairs_in_blocks
    monkeypatch.setattr(
        similarity,
        "pairs_in_blocks",
        lambda df, *args: inputs.append(df) or original(df, *args),
    )
    members = [(owner, 100 * owner + n) for owner in range(30) for n in range(20)] + [
        (30, n) for n in range(19)
    ]
    actual_df = similarity.find_similar_sets(
        stored(members, "owner", "item"), threshold=Fraction(3, 5), min_size=5
    )
    assert rows(actual_df) == [(0, 30, 19, 0.95)]
    assert rows(inputs[0].select("set_id").distinct()) == [(0,), (30,)]


@pytest.mark.parametrize("rows_per_task", [10_000, 300])
def test_allocation_matches_sequential_reference(
    stored, rng, configure, many_partitions, rows_per_task
):
    configure({ROWS_PER_TASK_KEY: rows_per_task})
    stock = {BIG + item: rng.randrange(8) for item in range(30)} | {0: 25}
    preferences = []
    for person in range(BIG, BIG + 160):
        items = [0] * (person % 2) + rng.sample(sorted(stock)[1:], rng.randint(1, 4))
        priority = rng.randrange(9)
        preferences += [
            (person, priority, item, n, stock[item])
            for n, item in enumerate(items, start=1)
        ]
    allocations_df = allocate_by_priority(
        stored(preferences, "person", "priority", "item", "wish_no", "stock")
    )
    assert rows(allocations_df) == brute_force.serve_in_turn(preferences)


def generate_graph_edges(rng: random.Random, chain_length: int) -> set[tuple]:
    """Generate edges for one high-degree group, an attached chain with shuffled IDs and small random components."""
    chain = [0, *rng.sample(range(BIG, BIG + chain_length), chain_length)]
    edges = {(member, 0) for member in range(40)}
    edges |= {
        (chain[n + offset], 1000 + n) for n in range(chain_length) for offset in (0, 1)
    }
    return edges | {(rng.randrange(1, 150), rng.randrange(1, 90)) for _ in range(90)}


@pytest.mark.parametrize("steps", [1, 6])
def test_pagerank_matches_reference_with_sharded_hot_keys(
    stored, rng, configure, steps
):
    configure({ROWS_PER_TASK_KEY: 3})
    edges = generate_graph_edges(rng, 5)
    scores_df = graph.compute_pagerank(
        stored(edges, "member", "group"), steps=steps, damping=0.85
    )
    expected = brute_force.compute_random_walk_scores(edges, steps, 0.85)
    assert {group: score for group, _, score in rows(scores_df)} == pytest.approx(
        expected, rel=1e-12
    )


def test_connected_components_handles_long_chains(stored, rng):
    edges = generate_graph_edges(rng, 200)
    assignments = rows(graph.connected_components(stored(edges, "member", "group")))
    actual = brute_force.group_into_sets(
        (component, member) for member, component in assignments
    )
    expected = brute_force.find_connected_components(
        edges, {member for member, _ in edges}
    )
    assert sorted(actual.values(), key=min) == expected
    assert len(assignments) == sum(map(len, expected))


def test_nearest_origin_ties_are_broken_by_smallest_id(stored, rng):
    edges = generate_graph_edges(rng, 30)
    origins = [7, 3, BIG + 1, BIG + 2]
    actual_df = graph.find_nearest_origins(
        stored(edges, "member", "group"), stored(zip(origins), "member")
    )
    expected = brute_force.nearest_origins(edges, origins)
    assert rows(actual_df) == sorted(
        (member, *route) for member, route in expected.items()
    )


def test_sharding_hot_keys_does_not_change_factors(stored, rng, configure, monkeypatch):
    monkeypatch.setattr(factors, "PASSES", 2)
    edges_df = stored(generate_graph_edges(rng, 5), "member", "group")

    def fit_factors(rows_per_task: int) -> np.ndarray:
        configure({ROWS_PER_TASK_KEY: rows_per_task})
        factor_dfs = factors.factorize(edges_df, nonnegative=True)
        return np.array([vector for df in factor_dfs for _, vector in rows(df)])

    unsharded = fit_factors(10_000)
    assert unsharded.min() >= 0 and unsharded.max(axis=1).min() > 0
    assert fit_factors(3) == pytest.approx(unsharded, abs=1e-9)


def test_nearest_neighbour_search_has_high_recall(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, factors.RANK))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        pa.table({"item": range(len(vectors)), "factors": list(vectors)})
    )
    actual = set(
        rows(neighbours.find_nearest_neighbours(df, 5).select("item", "other_item"))
    )
    expected = {
        (item, other)
        for item, vector in enumerate(vectors)
        for other in np.argsort(-vectors @ vector)[1:6]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_latest_record_does_not_mix_values_across_rows(stored):
    versions_df = stored(
        [(1, 9, None), (1, None, 2), (1, 3, 1), (2, None, None)], "key", "value", "time"
    )
    assert rows(get_latest_records(versions_df, "key", ["time", "value"])) == [
        (1, None, 2),
        (2, None, None),
    ]


def test_upserts_include_only_new_keys_and_strictly_newer_rows(stored):
    target_df = stored([(1, 5), (2, 5), (3, 5), (4, None)], "key", "time")
    incoming_df = stored(
        [(1, 6), (2, 5), (3, None), (4, None), (5, None)], "key", "time"
    )
    upserts_df = find_upserts(target_df, incoming_df, "key", ["time"])
    assert rows(upserts_df) == [(1, 6, "updated"), (5, None, "inserted")]


def test_group_comparison_is_set_based_and_respects_null_positions(stored):
    old_df = stored([(1, 7, None), (2, 7, None), (3, 1, 1), (5, 1, 1)], "key", "a", "b")
    new_df = stored(
        [(1, 7, None), (2, None, 7), (4, 1, 1), (5, 1, 1), (5, 2, 2)], "key", "a", "b"
    )
    assert rows(compare_groups(old_df, new_df, "key")) == [
        (1, "unchanged", 1, 1),
        (2, "updated", 1, 1),
        (3, "deleted", 1, 0),
        (4, "inserted", 0, 1),
        (5, "updated", 1, 2),
    ]


def test_vectors_are_shuffled_once_per_block_not_per_edge(stored, monkeypatch):
    row_counts, original = [], factors.map_groups
    monkeypatch.setattr(factors, "PASSES", 1)
    monkeypatch.setattr(
        factors,
        "map_groups",
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    factors.factorize(stored(np.ndindex(60, 60), "member", "group"), nonnegative=False)
    assert max(row_counts) == 60 * 4


def test_refining_exact_neighbours_adds_no_candidate_pairs(spark, monkeypatch):
    pair_counts, original = [], neighbours._best
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda df, width: pair_counts.append(df.count()) or original(df, width),
    )
    vectors = np.random.default_rng(0).normal(size=(200, factors.RANK))
    neighbours.find_nearest_neighbours(
        spark.createDataFrame(pa.table({"item": range(200), "factors": list(vectors)})),
        5,
    )
    assert (
        pair_counts[1:] == [200 * 5 * neighbours.SEARCH_WIDTH] * neighbours.REFINEMENTS
    )
