"""Test top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from matinee.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from matinee.llm.search import quantize, top_k
from tests.compare import rows
from tests.llm.texts import add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, vector))), i)
            for i, vector in vectors
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("shard_size, largest", [(8192, 3), (60, 3), (400, 2**29)])
def test_top_k_matches_brute_force_with_ties_and_duplicates(
    table, rng, shard_size, largest
):
    vectors = [[rng.randint(-largest, largest) for _ in range(4)] for _ in range(700)]
    vectors += [[largest] * 4] * 350 + [[0] * 4, [], [2], [1] * 6]
    vectors = list(zip(rng.sample(range(2**60, 2**60 + 9999), len(vectors)), vectors))
    queries = vectors[:-4:12] + vectors[-4:]
    vectors = vectors + vectors[1:9]
    vectors_df = add_conflicting_columns(
        table([*vectors, (None, [9] * 4), (1, None)], VECTOR_SCHEMA), "shard", "score"
    )
    assert rows(
        top_k(table(queries, VECTOR_SCHEMA), vectors_df, 5, shard_size=shard_size)
    ) == brute_force_top_k(queries, vectors, 5)


def test_fewer_than_k_candidates(table):
    vectors_df = table([(1, [1]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = table([], VECTOR_SCHEMA)
    assert rows(top_k(vectors_df, vectors_df, 5)) == [(1, 1, 2, -3), (2, 1, 1, -3)]
    assert (
        top_k(vectors_df, empty_df, 5).isEmpty()
        and top_k(empty_df, vectors_df, 5).isEmpty()
    )


def test_only_finite_vectors_are_quantized(table):
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = table(
        enumerate(vectors), "vec_id bigint, embedding array<float>"
    ).select(quantize("embedding", 256))
    assert rows(quantized_df) == [(None,)] * 4 + [([128, -1],)]


def test_bounds_prune_most_clusters_and_min_score_prunes_more():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (32, 16))
    vectors = np.repeat(centroids, 256, axis=0) + rng.integers(-20, 20, (32 * 256, 16))
    tree = BallTreeNode(np.arange(len(vectors)), vectors)

    def count_dot_products(min_score: int) -> int:
        search = TopKSearch(np.full(32, -1), centroids, np.full(32, min_score), 5)
        search.visit(tree)
        return search.products

    assert (
        count_dot_products(10**9)
        == 0
        < count_dot_products(NO_SCORE)
        < 0.3 * 32 * len(vectors)
    )
