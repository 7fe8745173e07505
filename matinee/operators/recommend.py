"""Top-N recommendations from ranked lists, excluding items a customer has already seen."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.operators.ranking import SortOrder, add_running_counts, top_n_per_group
from matinee.operators.reshape import prepend_literal_columns, union_all
from matinee.operators.skew import find_skewed_keys, salt_skewed_keys
from matinee.session import (
    SHUFFLE_PARTITIONS_KEY,
    estimate_num_partitions,
    rows_per_task,
)
from matinee.sources.scratch import materialize

FIRST_PAGE_SIZE = 16
BUCKETS_PER_TASK = 8


def recommend_unseen(
    interests: DataFrame,
    lists: DataFrame,
    excluded: DataFrame,
    *,
    list_key: Sequence[str],
    order: SortOrder,
    rank_within: Sequence[str],
    limit: int,
    large: DataFrame | None = None,
    excluded_count: int | None = None,
) -> DataFrame:
    """Rank the entries of the lists each customer follows, omitting their excluded items.

    Joining each customer to a full list would scale with customers times items. However, a customer
    with n exclusions always has their top `limit` within the first n + `limit` positions. Fetching only
    those gives the same result at a cost proportional to the customer's history.

    Args:
        interests: one row per customer and followed list. An optional `max_skipped` column gives an
            upper bound on the customer's exclusions from that list, which reduces the work further.
        lists: a materialized DataFrame with one row per entry, holding the item and `order` columns.
            An item may have several entries, such as a film under two titles.
        excluded: two columns, customer and item, named as in `interests` and `lists`. Duplicate pairs
            should be rare. A null customer excludes nothing.
        list_key: the columns that identify a list; empty if all customers follow the same one.
        order: the sort order within a list, best first.
        rank_within: the customer and any other columns to rank within; lists sharing them are pooled.
        limit: the maximum dense rank to keep.
        large: materialized `find_skewed_keys` output for the customers, to avoid a scan of `excluded`.
        excluded_count: the approximate row count of `excluded`, to avoid another scan.

    Returns:
        The columns of `interests` and `lists`, plus `reco_rank`.
    """
    customer_col, item_col = excluded.columns
    if "max_skipped" not in interests.columns:
        history_sizes = excluded.groupBy(customer_col).agg(
            count("*").alias("max_skipped")
        )
        interests = materialize(
            interests.join(history_sizes, customer_col, "left"), "interests"
        )
    candidates_df = candidates(
        interests, lists, customer_col, item_col, list_key, order, limit
    )
    if large is None:
        large = materialize(find_skewed_keys(excluded, customer_col), "large_customers")
    depth = least(zeroifnull("max_skipped") + limit, lit(lists.count()))
    candidate_count = interests.agg(zeroifnull(F.sum(depth))).first()[0]
    num_partitions = estimate_num_partitions(
        lists.sparkSession, candidate_count + (excluded_count or excluded.count())
    )
    unseen = _filter_excluded(candidates_df, excluded, large, num_partitions)
    # Unsalted customers are ranked in their current partition; only salted ones need another shuffle.
    unsalted = top_n_per_group(
        unseen.filter("share IS NULL"),
        [*rank_within, "share"],
        order,
        limit,
        "reco_rank",
    )
    salted = top_n_per_group(
        unseen.filter("share IS NOT NULL"), rank_within, order, limit, "reco_rank"
    )
    return unsalted.unionByName(salted).drop("share")


def candidates(
    interests: DataFrame,
    lists: DataFrame,
    customer_col: str,
    item_col: str,
    list_key: Sequence[str],
    order: SortOrder,
    limit: int,
) -> DataFrame:
    """Join each interest to the first `max_skipped` + `limit` positions of its list.

    Most customers request the first page of a few lists, which skews the join. Requests are therefore
    salted into a few buckets (`lane`) per task, and entries are replicated to each bucket that needs
    them. A list with no more followers than an average bucket uses a single bucket.
    """
    num_buckets = BUCKETS_PER_TASK * int(
        interests.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    popular_hashes = list(
        _find_large_lists(interests, list_key, interests.count() / num_buckets)
    )
    salt = when(
        _hash_list_key(list_key).isin(popular_hashes),
        pmod(xxhash64(customer_col), lit(num_buckets)),
    ).otherwise(0)
    requests = (
        interests.withColumn("depth", zeroifnull("max_skipped") + limit)
        .withColumn("lane", salt)
        .withColumn("page", explode(sequence(lit(0), _get_page_number("depth"))))
    )
    page_key = [*list_key, "page"]
    replicated = union_all(
        _paginate_entries(subset, max_length, list_key, item_col, order, limit)
        .join(
            requests.groupBy(*join_key, "lane").agg(F.max("depth").alias("deepest")),
            join_key,
        )
        .filter("position <= deepest")
        for subset, max_length, join_key in _split_lists_by_size(
            lists, list_key, popular_hashes
        )
    )
    # A sort-merge join keeps requests for the same page adjacent, so their candidates compress well.
    return (
        requests.join(replicated.hint("merge"), [*page_key, "lane"])
        .filter("position <= depth")
        .drop("max_skipped", "depth", "lane", "page", "position", "deepest")
    )


def _filter_excluded(
    candidates_df: DataFrame, excluded: DataFrame, large: DataFrame, num_partitions: int
) -> DataFrame:
    """Anti-join against `excluded`, keeping each unsalted customer in one partition for top-N filtering.

    A join on customer and item would spread their rows across partitions, forcing most to be reshuffled.
    """
    customer_col, item_col = excluded.columns
    combined = candidates_df.unionByName(
        prepend_literal_columns(excluded.dropna(), exclusion=True),
        allowMissingColumns=True,
    )
    exclusion_count = count("exclusion").over(
        Window.partitionBy(customer_col, "share", item_col)
    )
    return (
        salt_skewed_keys(combined, large, customer_col, by=item_col)
        .repartition(num_partitions, customer_col, "share")
        .withColumn("exclusions", exclusion_count)
        .filter("exclusions = 0")
        .select(
            customer_col,
            item_col,
            *candidates_df.drop(customer_col, item_col).columns,
            "share",
        )
    )


def _paginate_entries(
    lists: DataFrame,
    max_length: int | None,
    list_key: Sequence[str],
    item_col: str,
    order: SortOrder,
    limit: int,
) -> DataFrame:
    """Return the entries eligible for ranking, with their `position` and `page`.

    Only an item's first entry advances the position, since excluding an item removes all its entries.
    """
    ranked = add_running_counts(
        top_n_per_group(lists, [*list_key, item_col], order, limit, "entry_no"),
        list_key,
        order,
        row_count=max_length,
        place=dense_rank(),
        later_entries=expr("count_if(entry_no > 1)"),
    )
    entries = ranked.selectExpr(
        *lists.columns, "greatest(place - later_entries, 1) AS position"
    )
    return entries.withColumn("page", _get_page_number("position"))


def _split_lists_by_size(
    lists: DataFrame, list_key: Sequence[str], popular_hashes: list[int]
) -> list[tuple[DataFrame, int | None, list[str]]]:
    """Split `lists` into (subset, upper bound on list length, key for joining to requests) tuples.

    A list that fits in one task is shuffled to a single partition and joined to its salt bucket
    there, unless it is in `popular_hashes`.
    """
    page_key = [*list_key, "page"]
    if not list_key:
        return [(lists, None, page_key)]
    max_rows = rows_per_task(lists.sparkSession)
    lengths = _find_large_lists(lists, list_key, max_rows)
    is_long = _hash_list_key(list_key).isin(list(lengths))
    is_popular = _hash_list_key(list_key).isin(popular_hashes)
    subsets = [
        (
            lists.filter(~is_long & ~is_popular).repartition(*list_key),
            max_rows,
            list(list_key),
        )
    ]
    if set(popular_hashes) - set(lengths):
        subsets.append(
            (
                lists.filter(~is_long & is_popular).repartition(*list_key),
                max_rows,
                page_key,
            )
        )
    if lengths:
        subsets.append((lists.filter(is_long), max(lengths.values()), page_key))
    return subsets


def _find_large_lists(
    df: DataFrame, list_key: Sequence[str], threshold: float
) -> dict[int, int]:
    """Collect row counts, keyed by `_hash_list_key`, for the few lists with more than `threshold` rows."""
    return dict(
        df.groupBy(_hash_list_key(list_key))
        .count()
        .filter(col("count") > threshold)
        .collect()
    )


def _hash_list_key(list_key: Sequence[str]) -> Column:
    return xxhash64(*list_key or [lit("")])


def _get_page_number(position_col: str) -> Column:
    """Map a list position to its page number.

    Page size grows with position. A short history needs one page; a very long one needs many,
    which are spread across tasks.
    """
    return expr(f"int(sqrt(({position_col} - 1) / {FIRST_PAGE_SIZE}))")
