"""Brute-force reference implementations of operators that are hard to express in SQL."""

from collections import Counter, defaultdict
from itertools import combinations, permutations


def group_into_sets(pairs) -> dict:
    grouped = defaultdict(set)
    for key, member in pairs:
        grouped[key].add(member)
    return grouped


def rank_cooccurring_items(basket_items, min_support: int, limit: int) -> list[tuple]:
    """Return (item, other item, rank, shared basket count) rows from (basket, item) pairs."""
    pair_counts = Counter(
        pair
        for basket in group_into_sets(basket_items).values()
        for pair in permutations(basket, 2)
    )
    frequent = group_into_sets(
        (a, (-n, b)) for (a, b), n in pair_counts.items() if n >= min_support
    )
    return sorted(
        (item, other_item, rank, -negated_count)
        for item, candidates in frequent.items()
        for rank, (negated_count, other_item) in enumerate(
            sorted(candidates)[:limit], start=1
        )
    )


def similar_sets(memberships) -> list[tuple]:
    """Return pairs of sets with at least five items each and a Jaccard similarity of at least 3/5."""
    sets = sorted(
        (set_id, items)
        for set_id, items in group_into_sets(memberships).items()
        if len(items) >= 5
    )
    return [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(sets, 2)
        if 5 * len(a & b) >= 3 * (len(a) + len(b) - len(a & b))
    ]


def serve_in_turn(preferences) -> list[tuple]:
    """Allocate by priority, returning (person, item, rank) from (person, priority, item, rank, stock) rows."""
    allocated_counts, allocations = Counter(), {}
    for person, _, item, rank, stock in sorted(
        preferences, key=lambda row: (-row[1], row[0], row[3])
    ):
        if (
            allocations.setdefault(person, (None, None))[0] is None
            and allocated_counts[item] < stock
        ):
            allocated_counts[item] += 1
            allocations[person] = item, rank
    return sorted((person, *allocation) for person, allocation in allocations.items())


def compute_random_walk_scores(edges, steps: int, damping: float) -> dict:
    """Return each group's PageRank score, recomputing every node on each iteration."""
    typed_edges = [(("member", member), ("group", group)) for member, group in edges]
    adjacency = group_into_sets([*typed_edges, *(edge[::-1] for edge in typed_edges)])
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(steps):
        scores = {
            node: (1 - damping) / len(scores)
            + damping * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    return {
        node: score
        for (node_type, node), score in scores.items()
        if node_type == "group"
    }


def compute_hop_distances(origin, edges) -> dict:
    groups_by_member = group_into_sets(edges)
    members_by_group = group_into_sets(edge[::-1] for edge in edges)
    hops, queue = {origin: 0}, [origin]
    for member in queue:
        for group in groups_by_member[member]:
            for neighbour in members_by_group.pop(group, set()) - hops.keys():
                hops[neighbour] = hops[member] + 1
                queue.append(neighbour)
    return hops


def nearest_origins(edges, origins) -> dict:
    """Return (nearest origin, hop count) for each member that can reach an origin."""
    distances = group_into_sets(
        (m, (hops, o))
        for o in origins
        for m, hops in compute_hop_distances(o, edges).items()
    )
    return {member: min(candidates)[::-1] for member, candidates in distances.items()}


def find_connected_components(edges, members) -> list[set]:
    unvisited, components = set(members), []
    while unvisited:
        components.append(set(compute_hop_distances(min(unvisited), edges)))
        unvisited -= components[-1]
    return components
