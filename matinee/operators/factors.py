"""Learn latent factors for each node of a bipartite graph using alternating least squares (ALS).

The dot product of two factor vectors measures the affinity between a member and a group (Hu et al.,
"Collaborative Filtering for Implicit Feedback Datasets"). A node's normal equations are sums over
its links. For a hub (a high-degree node), several tasks compute partial sums that are merged before
solving, so the model does not depend on partitioning. Nodes are solved in blocks, and a vector is
shuffled once per block that needs it, rather than once per link.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from matinee.operators.batches import (
    Batches,
    Columns,
    lists,
    map_batches,
    map_groups,
    run_start_mask,
)
from matinee.operators.graph import shard_hubs
from matinee.session import estimate_num_partitions, rows_per_task
from matinee.sources.scratch import IterationCheckpointer, materialize

RANK = 16
PASSES = 6
CONFIDENCE = 5.0
REGULARIZATION = 1.0
NONNEGATIVE_SWEEPS = 20
SOLVED_AT_ONCE = 1024

_SIDES = [("member", "group"), ("group", "member")]
_VECTORS = "node bigint, factors array<double>"
_SHARDS = f"{_VECTORS}, sums array<double>"

Solver = Callable[[np.ndarray], np.ndarray]


def factorize(links: DataFrame, *, nonnegative: bool) -> tuple[DataFrame, DataFrame]:
    """Return the member and group `factors` learned from materialized, distinct links."""
    spark = links.sparkSession
    edges = shard_hubs(links, rows_per_task(spark))
    num_blocks = estimate_num_partitions(spark, links.count())
    routes = {
        side: _build_routing_table(edges, side, other_side, num_blocks)
        for side, other_side in _SIDES
    }
    checkpointers = {
        side: IterationCheckpointer(spark, f"{side}_factors")
        for side in ("member", "group")
    }
    noise = [
        xxhash64(lit(factor), "group") / (2.0**63 * RANK**0.5) for factor in range(RANK)
    ]
    initial_factors = array(*(map(F.abs, noise) if nonnegative else noise))
    vectors = {
        "group": links.select("group").distinct().withColumn("factors", initial_factors)
    }
    for side, other_side in _SIDES * PASSES:
        solve = partial(
            _solve, gram=_gram_matrix(vectors[other_side]), nonnegative=nonnegative
        )
        neighbours = routes[side].join(vectors[other_side], other_side).drop(other_side)
        shards = map_groups(
            neighbours, ["block"], partial(_sum_blocks, solve=solve), _SHARDS
        )
        solved = map_groups(
            shards, ["node"], partial(_solve_hubs, solve=solve), _VECTORS
        )
        vectors[side] = checkpointers[side].store(
            solved.withColumnRenamed("node", side)
        )
    return vectors["member"], vectors["group"]


def dot(left: str, right: str) -> Column:
    return expr(" + ".join(f"{left}[{k}] * {right}[{k}]" for k in range(RANK)))


def as_matrix(vectors: pa.ListArray, width: int = RANK) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _build_routing_table(
    edges: DataFrame, side: str, other_side: str, num_blocks: int
) -> DataFrame:
    """Map each shard of an `other_side` node to the `nodes` it is linked to in each `block`.

    Hub shards are assigned to separate blocks with negative IDs.
    """
    block_id = pmod(xxhash64(side, f"{side}_shard"), lit(num_blocks))
    is_hub = col(f"{side}_degree") > rows_per_task(edges.sparkSession)
    with_blocks = edges.withColumn(
        "block", when(is_hub, -1 - block_id).otherwise(block_id)
    )
    shard_key = [other_side, f"{other_side}_shard"]
    routes = (
        with_blocks.repartition(num_blocks, *shard_key)
        .groupBy(*shard_key, "block")
        .agg(collect_list(side).alias("nodes"))
    )
    return materialize(routes.select(other_side, "block", "nodes"), "routes")


def _gram_matrix(vectors: DataFrame) -> np.ndarray:
    """Return the sum of the vectors' outer products, which accounts for all unobserved links."""

    def sum_outer_products(batches: Batches) -> Iterator[Columns]:
        total = np.zeros((RANK, RANK))
        for batch in batches:
            matrix = as_matrix(batch["factors"])
            total += matrix.T @ matrix
        yield np.arange(RANK**2), total.ravel()

    cells = map_batches(
        vectors.select("factors"), sum_outer_products, "cell bigint, value double"
    )
    totals = dict(cells.groupBy("cell").sum("value").collect())
    return np.reshape([totals.get(cell, 0.0) for cell in range(RANK**2)], (RANK, RANK))


def _sum_blocks(routes: pa.RecordBatch, solve: Solver) -> Columns:
    """Return `factors` for each non-hub node and partial `sums` for each hub in a batch of complete blocks."""
    node_ids = routes["nodes"].flatten().to_numpy()
    route_indices = routes["nodes"].value_parent_indices().to_numpy()
    order = np.argsort(node_ids, kind="stable")
    node_ids = node_ids[order]
    route_indices = route_indices[order]
    offsets = np.flatnonzero(run_start_mask(node_ids))
    is_unsharded = routes["block"].to_numpy()[route_indices[offsets]] >= 0
    links = np.split(route_indices, offsets[1:])
    # Append a 1 so that the summed outer products also hold the sum and count of the vectors.
    vectors = np.pad(as_matrix(routes["factors"]), [(0, 0), (0, 1)], constant_values=1)
    factors, partial_sums = [], []
    for start in range(0, len(offsets), SOLVED_AT_ONCE):
        chunk = slice(start, start + SOLVED_AT_ONCE)
        sums = np.array(
            [
                neighbours.T @ neighbours
                for neighbours in (vectors[rows] for rows in links[chunk])
            ]
        )
        factors.append(solve(sums[is_unsharded[chunk]]).ravel())
        partial_sums.append(sums[~is_unsharded[chunk]].ravel())
    factors = np.concatenate(factors)
    partial_sums = np.concatenate(partial_sums)
    return (
        node_ids[offsets],
        lists(factors, is_unsharded * RANK),
        lists(partial_sums, ~is_unsharded * (RANK + 1) ** 2),
    )


def _solve_hubs(shards: pa.RecordBatch, solve: Solver) -> Columns:
    node_ids = shards["node"].to_numpy()
    is_unsharded = shards["sums"].value_lengths().to_numpy() == 0
    hub_ids, offsets = np.unique(node_ids[~is_unsharded], return_index=True)
    sums = np.add.reduceat(as_matrix(shards["sums"], (RANK + 1) ** 2), offsets).reshape(
        -1, RANK + 1, RANK + 1
    )
    factors = np.concatenate([as_matrix(shards["factors"]), solve(sums)])
    return np.concatenate([node_ids[is_unsharded], hub_ids]), lists(
        factors.ravel(), [RANK] * len(factors)
    )


def _solve(sums: np.ndarray, gram: np.ndarray, nonnegative: bool) -> np.ndarray:
    """Solve each node's normal equations, using coordinate descent if `nonnegative` is set."""
    ridge = REGULARIZATION * sums[:, RANK:, RANK:] * np.eye(RANK)
    lhs = gram + CONFIDENCE * sums[:, :RANK, :RANK] + ridge
    rhs = (1 + CONFIDENCE) * sums[:, RANK, :RANK]
    if not nonnegative or not len(sums):
        return np.linalg.solve(lhs, rhs[..., None])[..., 0]
    factors = np.zeros_like(rhs)
    for factor in [*range(RANK)] * NONNEGATIVE_SWEEPS:
        residual = rhs[:, factor] - np.einsum("nk,nk->n", lhs[:, factor], factors)
        factors[:, factor] = np.maximum(
            factors[:, factor] + residual / lhs[:, factor, factor], 0
        )
    return factors
