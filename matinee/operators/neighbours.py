"""Approximate nearest neighbour search by cosine similarity that scales linearly."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    floor,
    posexplode,
    row_number,
    when,
)

from matinee.operators.batches import (
    Columns,
    derive_columns,
    lists,
    map_groups,
    run_start_mask,
    expand_runs,
)
from matinee.operators.factors import RANK, as_matrix
from matinee.operators.ranking import add_running_counts, top_n_per_group
from matinee.sources.scratch import IterationCheckpointer, materialize

SORT_ORDERS = 4
SIGNATURE_BITS = 24
BLOCK_SIZE = 512
# During the search, each item keeps this multiple of the requested number of neighbours.
SEARCH_WIDTH = 3
REFINEMENTS = 2
# Floating-point tolerance for the same cosine summed in different orders.
ROUNDING = 1e-12


def find_nearest_neighbours(vectors: DataFrame, limit: int) -> DataFrame:
    """Find the `limit` nearest neighbours of each `item` by cosine similarity of `factors`.

    Items are sorted by random-hyperplane LSH signature, which places similar vectors close together
    (Charikar, "Similarity Estimation Techniques from Rounding Algorithms"), and compared within
    evenly sized blocks of several such sort orders. Block size is fixed even if all vectors are equal.
    The result is then refined using neighbours of neighbours (Dong et al., "Efficient k-nearest
    neighbor graph construction"). The search is approximate; tests require recall above 95%.

    Returns:
        Columns item, neighbour_rank, other_item and similarity (cosine).
    """
    hashed = derive_columns(
        vectors,
        ["factors"],
        _compute_lsh_signatures,
        "direction array<double>, signatures array<bigint>",
    )
    hashed = materialize(hashed, "directions")
    width = SEARCH_WIDTH * limit
    checkpointer = IterationCheckpointer(vectors.sparkSession, "neighbours")
    neighbours = checkpointer.store(_best(_pairs_within_blocks(hashed, width), width))
    for _ in range(REFINEMENTS):
        neighbours = checkpointer.store(
            _best(
                _find_two_hop_pairs(neighbours, hashed.drop("signatures"), width), width
            )
        )
    return neighbours.filter(col("neighbour_rank") <= limit)


def _compute_lsh_signatures(factors: pa.ListArray) -> Columns:
    vectors = as_matrix(factors)
    vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
    )
    hyperplanes = np.random.default_rng(0).normal(
        size=(SORT_ORDERS, RANK, SIGNATURE_BITS)
    )
    # Centre the hyperplanes so they also separate vectors with no negative components.
    hyperplanes -= hyperplanes.mean(axis=1, keepdims=True)
    signatures = ((vectors @ hyperplanes > 0) @ (1 << np.arange(SIGNATURE_BITS))).T
    return [
        lists(matrix.ravel(), [matrix.shape[1]] * len(matrix))
        for matrix in (vectors, signatures)
    ]


def _pairs_within_blocks(hashed: DataFrame, width: int) -> DataFrame:
    item_count = max(hashed.count(), 1)
    signatures = hashed.select(
        "item", "direction", posexplode("signatures").alias("order_no", "signature")
    )
    ranked = add_running_counts(
        signatures,
        ["order_no"],
        ["signature", "item"],
        row_count=item_count * SORT_ORDERS,
        place=row_number(),
    )
    block_no = floor(
        (col("place") - 0.5) * (ceil(item_count / BLOCK_SIZE) / item_count)
    )
    return map_groups(
        ranked.select("order_no", block_no.alias("block_no"), "item", "direction"),
        ["order_no", "block_no"],
        partial(_find_closest_pairs, width=width),
        "item bigint, other_item bigint, similarity double",
    )


def _find_closest_pairs(blocks: pa.RecordBatch, width: int) -> Columns:
    items = blocks["item"].to_numpy()
    unit_vectors = as_matrix(blocks["direction"])
    results = []
    block_starts = np.flatnonzero(
        run_start_mask(blocks["order_no"].to_numpy(), blocks["block_no"].to_numpy())
    )
    for rows in np.split(np.arange(len(blocks)), block_starts[1:]):
        rows = rows[items[rows].argsort()]
        cosines = unit_vectors[rows] @ unit_vectors[rows].T
        np.fill_diagonal(cosines, -np.inf)
        top_idx = np.argsort(-cosines, axis=1, kind="stable")[
            :, : min(width, len(rows) - 1)
        ]
        similarity = np.take_along_axis(cosines, top_idx, axis=1)
        results.append(
            (
                np.repeat(items[rows], top_idx.shape[1]),
                items[rows][top_idx].ravel(),
                similarity.ravel(),
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _find_two_hop_pairs(
    neighbours: DataFrame, unit_vectors: DataFrame, width: int
) -> DataFrame:
    """Score pairs linked by one hop in either direction, optionally followed by one forward hop.

    Pairs are grouped by the linking item `via`, so each vector is shuffled once per edge rather than
    once per pair. A pair is pruned if its item already has `width` closer neighbours.
    """
    threshold = when(count("*") >= width, F.min("similarity") - ROUNDING).otherwise(
        -np.inf
    )
    adjacency = neighbours.groupBy("item").agg(
        collect_list("other_item").alias("held"), threshold.alias("bar")
    )
    edges_expr = "stack(3, item, other_item, true, other_item, item, false, item, item, true) AS (via, item, ahead)"
    edges = neighbours.selectExpr(edges_expr).repartition("item").groupBy("item", "via")
    return map_groups(
        edges.agg(bool_or("ahead").alias("ahead"))
        .join(unit_vectors, "item")
        .join(adjacency, "item"),
        ["via"],
        _score_neighbourhood_pairs,
        "item bigint, other_item bigint, similarity double",
    )


def _score_neighbourhood_pairs(steps: pa.RecordBatch) -> Columns:
    """Score every item in each `via` group against the items flagged `ahead`.

    An existing neighbour pair is emitted only in the group where `via` is its `other_item`.
    """
    via, items, thresholds = (steps[name].to_numpy() for name in ("via", "item", "bar"))
    is_forward = np.asarray(steps["ahead"])
    unit_vectors = as_matrix(steps["direction"])
    results = []
    for rows in np.split(
        np.arange(len(steps)), np.flatnonzero(run_start_mask(via))[1:]
    ):
        targets = rows[is_forward[rows]]
        adjacency = steps["held"].slice(rows[0], len(rows))
        # Sum in a fixed order so equal vectors get identical cosines in every task.
        cosines = np.cumsum(unit_vectors[rows, None] * unit_vectors[targets], axis=2)[
            ..., -1
        ]
        mask = (cosines >= thresholds[rows, None]) & (
            items[rows, None] != items[targets]
        )
        edge_idx, col_idx = np.nonzero(
            adjacency.flatten().to_numpy()[:, None] == items[targets]
        )
        mask[
            expand_runs(adjacency.value_lengths().to_numpy())[0][edge_idx], col_idx
        ] = (items[targets[col_idx]] == via[rows[0]])
        row_idx, col_idx = np.nonzero(mask)
        results.append((items[rows[row_idx]], items[targets[col_idx]], cosines[mask]))
    return [np.concatenate(column) for column in zip(*results)]


def _best(pairs: DataFrame, width: int) -> DataFrame:
    deduplicated = pairs.groupBy("item", "other_item").agg(
        F.max("similarity").alias("similarity")
    )
    ranked = top_n_per_group(
        deduplicated,
        ["item"],
        [desc("similarity"), "other_item"],
        width,
        "neighbour_rank",
    )
    return ranked.select("item", "neighbour_rank", "other_item", "similarity")
