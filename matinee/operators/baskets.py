"""Item co-occurrence counts for market basket analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, explode, struct

from matinee.functions.sets import set_fingerprint
from matinee.operators.joins import join_aggregated, pairs_in_blocks
from matinee.operators.ranking import top_n_per_group
from matinee.operators.reshape import prefix_columns
from matinee.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 32
ITEM_CLASSES_PER_BLOCK = 64


def find_top_cooccurrences(
    basket_items: DataFrame, basket_key: Sequence[str], *, min_shared: int, limit: int
) -> DataFrame:
    """Return the exact top `limit` co-occurring items for each item, ranked by shared baskets.

    Only baskets of at most MAX_SMALL_BASKET_SIZE items are exploded into pairs, which keeps the
    pair count linear in the row count. Larger baskets are still counted in full.

    Args:
        basket_items: a materialized table of distinct rows with the `basket_key` columns and `item`.
        min_shared: the minimum number of baskets that a pair must share.

    Returns:
        item, other_item, pair_rank, shared, confidence and lift. Ties are broken by ascending other_item.
    """
    sizes = basket_items.groupBy(*basket_key).agg(count("*").alias("size"))
    support = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    basket_count, max_size = sizes.agg(count("*"), F.max("size")).first()
    if (max_size or 0) <= MAX_SMALL_BASKET_SIZE:
        pairs = _count_small_basket_pairs(basket_items, basket_key)
    else:
        large_baskets = materialize(
            sizes.filter(col("size") > MAX_SMALL_BASKET_SIZE), "large_baskets"
        )
        pairs = _count_small_basket_pairs(
            basket_items.join(large_baskets, list(basket_key), "left_anti"), basket_key
        )
        # Items below minimum support cannot form a frequent pair; pruning them often removes most of a large basket.
        large_basket_items = basket_items.join(
            large_baskets, list(basket_key), "left_semi"
        )
        large_basket_items = join_aggregated(
            large_basket_items,
            support.filter(col("baskets") >= min_shared),
            "item",
            "left_semi",
        )
        pairs = _add_large_baskets(pairs, large_basket_items, basket_key, limit)

    frequent_pairs = pairs.filter(col("shared") >= min_shared)
    top_pairs = top_n_per_group(
        frequent_pairs, ["item"], [desc("shared"), "other_item"], limit, "pair_rank"
    )
    confidence = col("shared") / col("baskets")
    return join_aggregated(
        top_pairs.join(support, "item"), prefix_columns(support, "other"), "other_item"
    ).select(
        "item",
        "other_item",
        "pair_rank",
        "shared",
        confidence.alias("confidence"),
        (confidence / (col("other_baskets") / basket_count)).alias("lift"),
    )


def _count_small_basket_pairs(
    basket_items: DataFrame, basket_key: Sequence[str]
) -> DataFrame:
    return (
        basket_items.groupBy(*basket_key)
        .agg(collect_list("item").alias("items"))
        .withColumn("item", explode("items"))
        .withColumn("other_item", explode("items"))
        .filter("item != other_item")
        .groupBy("item", "other_item")
        .agg(count("*").alias("shared"))
    )


def _add_large_baskets(
    pairs: DataFrame, basket_items: DataFrame, basket_key: Sequence[str], limit: int
) -> DataFrame:
    """Add large-basket counts to `pairs`, plus the top-N candidates that occur only in large baskets.

    Items in exactly the same large baskets form an equivalence class (`kind`), and overlaps are
    counted between classes: a single basket with a third of all rows is one class and one overlap.
    Items in a class tie unless a small basket contributes, so only its lowest few IDs are candidates.
    """
    item_classes = materialize(
        basket_items.groupBy("item").agg(set_fingerprint(*basket_key).alias("kind")),
        "kinds",
    )
    basket_classes = (
        basket_items.join(item_classes, "item")
        .select(struct(*basket_key).alias("basket"), "kind")
        .distinct()
    )
    overlaps = materialize(
        _count_class_overlaps(materialize(basket_classes, "present_kinds")),
        "kind_overlaps",
    )

    updated_pairs = (
        pairs.join(item_classes, "item", "left")
        .join(prefix_columns(item_classes, "other"), "other_item", "left")
        .join(overlaps, ["kind", "other_kind"], "left")
        .selectExpr("item", "other_item", "shared + coalesce(count, 0) AS shared")
    )

    # Keep limit + 1, because an item can appear among the top candidates for its own class.
    lowest_ids = prefix_columns(
        top_n_per_group(item_classes, ["kind"], ["item"], limit + 1, "place"), "other"
    )
    order = [desc("count"), "other_item"]
    candidates = top_n_per_group(
        overlaps.join(lowest_ids, "other_kind"), ["kind"], order, limit + 1, "place"
    )
    large_basket_pairs = join_aggregated(item_classes, candidates, "kind").filter(
        "item != other_item"
    )

    all_pairs = updated_pairs.union(
        large_basket_pairs.select("item", "other_item", "count")
    )
    return all_pairs.groupBy("item", "other_item").agg(F.max("shared").alias("shared"))


def _count_class_overlaps(basket_classes: DataFrame) -> DataFrame:
    """Return the `count` of shared baskets per pair of classes. Each pair is counted once, then mirrored."""
    one_way = (
        pairs_in_blocks(basket_classes, "basket", "kind", ITEM_CLASSES_PER_BLOCK)
        .groupBy("kind", "other_kind")
        .count()
    )
    mirror_expr = (
        "inline(array((kind, other_kind), (other_kind AS kind, kind AS other_kind)))"
    )
    self_overlaps = basket_classes.selectExpr(
        "kind", "kind AS other_kind", "kind.size AS count"
    ).distinct()
    return one_way.selectExpr(mirror_expr, "count").union(self_overlaps)
