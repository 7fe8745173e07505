"""Algorithms on a bipartite graph of members and the groups they belong to.

Each takes `links`, a materialized table of distinct (member, group) rows. Members of a group are
neighbours, but messages pass from member to group to member and are aggregated at each step, so cost
is linear rather than quadratic in group size. Iterations are checkpointed to the shared scratch directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    xxhash64,
)

from matinee.operators.joins import join_aggregated
from matinee.operators.reshape import union_all
from matinee.session import rows_per_task
from matinee.sources.scratch import IterationCheckpointer, materialize

STEPS_PER_PLAN = 4


def shard_hubs(links: DataFrame, shard_size: int) -> DataFrame:
    """Materialize the links with a `_degree` and a `_shard` column for each endpoint.

    The shard is a salt that is 0 for low-degree nodes and splits a hub (a high-degree node)
    into shards of about `shard_size` links each.
    """
    edges = links
    for side, other_side in (("member", "group"), ("group", "member")):
        degrees = links.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        shard = pmod(xxhash64(other_side), ceil(col(f"{side}_degree") / shard_size))
        edges = join_aggregated(edges, degrees, side).withColumn(f"{side}_shard", shard)
    return materialize(edges, "edges")


def compute_pagerank(links: DataFrame, *, steps: int, damping: float) -> DataFrame:
    """Return each group's `degree` and PageRank `score` after `steps` iterations from uniform scores.

    Members and groups are both nodes. Group scores depend only on the previous iteration's member
    scores, and vice versa, so each iteration computes only the side needed for the final result.
    """
    shard_size = rows_per_task(links.sparkSession)
    edges = shard_hubs(links, shard_size)
    num_nodes = max(
        sum(links.agg(count_distinct("member"), count_distinct("group")).first()), 1
    )

    sender, receiver = ("member", "group") if steps % 2 else ("group", "member")
    scores = (
        edges.select(sender, f"{sender}_degree")
        .distinct()
        .withColumn("score", lit(1 / num_nodes))
    )
    for step in range(1, steps + 1):
        # Replicate a hub's contribution to each of its shards for the salted join.
        contributions = scores.selectExpr(
            sender,
            f"explode(sequence(0, ceil({sender}_degree / {shard_size}) - 1)) AS {sender}_shard",
            f"score / {sender}_degree AS share",
        )
        scores = (
            edges.join(contributions, [sender, f"{sender}_shard"])
            .groupBy(receiver, f"{receiver}_degree")
            .agg(((1 - damping) / num_nodes + damping * F.sum("share")).alias("score"))
        )
        if step % STEPS_PER_PLAN == 0 and step < steps:
            scores = materialize(scores, "scores")
        sender, receiver = receiver, sender
    return scores.withColumnRenamed("group_degree", "degree")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each member with the ID of its connected `component`."""
    representatives = links.groupBy("group").agg(F.min("member").alias("neighbour"))
    edges = join_aggregated(links, representatives, "group").selectExpr(
        "member AS node", "neighbour"
    )
    return edge_components(edges).toDF("member", "component")


def edge_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a (node, neighbour) edge list with a representative node of its `component`.

    Each iteration merges every node into the neighbour that comes first in a new pseudo-random order.
    This halves even a path graph, so the iteration count is logarithmic in the graph size (Bögeholz
    et al., "In-database connected component analysis").
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "edges")
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(
            materialize(_pick_merge_targets(edges, seed=len(merges)), "merges")
        )
        edges = checkpointer.store(_contract_edges(edges, merges[-1]))
    components = merges.pop()
    for merge_targets in reversed(merges):
        final_targets = components.toDF("into", "finally")
        components = merge_targets.join(final_targets, "into", "left").select(
            "node", coalesce("finally", "into").alias("into")
        )
    return components.toDF("node", "component")


def _pick_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_sorts_first = f"xxhash64({seed}, node) < xxhash64({seed}, neighbour)"
    endpoints = edges.selectExpr(
        "explode(array(node, neighbour)) AS end",
        f"if({node_sorts_first}, node, neighbour) AS first",
    )
    merge_target = expr(f"min_by(first, xxhash64({seed}, first))")
    return endpoints.groupBy(col("end").alias("node")).agg(merge_target.alias("into"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return (
        edges.join(merge_targets.toDF("node", "one"), "node")
        .join(merge_targets.toDF("neighbour", "other"), "neighbour")
        .filter("one != other")
        .selectExpr("least(one, other) AS node", "greatest(one, other) AS neighbour")
        .distinct()
    )


def find_nearest_origins(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable member's nearest `origin` (the smallest on a tie) and its distance in `hops`.

    `origins` has the column `member`. Runs a multi-source breadth-first search that materializes
    only the frontiers. A frontier's neighbours are in the previous, current or next frontier, so
    each hop only needs to exclude the last two frontiers.
    """
    initial = origins.join(links, "member", "left_semi").selectExpr(
        "member", "member AS origin", "0 AS hops"
    )
    frontiers = [materialize(initial.distinct(), "front")]
    while not frontiers[-1].isEmpty():
        visited = union_all(frontiers[-2:]).select("member")
        next_frontier = _expand_frontier(links, frontiers[-1]).join(
            visited, "member", "left_anti"
        )
        frontiers.append(
            materialize(next_frontier.withColumn("hops", lit(len(frontiers))), "front")
        )
    return union_all(frontiers)


def _expand_frontier(links: DataFrame, frontier: DataFrame) -> DataFrame:
    min_origin = F.min("origin").alias("origin")
    groups = links.join(frontier, "member").groupBy("group").agg(min_origin)
    return join_aggregated(links, groups, "group").groupBy("member").agg(min_origin)
