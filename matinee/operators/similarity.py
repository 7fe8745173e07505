"""Set similarity join that finds near-duplicate sets without an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    row_number,
    xxhash64,
)

from matinee.functions.sets import (
    hamming_distance,
    minhash_bands,
    parity_bitmap,
    set_fingerprint,
)
from matinee.operators.joins import join_aggregated, pairs_in_blocks
from matinee.operators.ranking import add_running_counts
from matinee.operators.reshape import prefix_columns
from matinee.sources.scratch import materialize

BANDS = 24
HASHES_PER_BAND = 3
SETS_PER_BLOCK = 256
BITMAP_WORDS = 4


def find_similar_sets(
    members: DataFrame, *, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find pairs of owners whose item sets have a Jaccard similarity of at least `threshold`.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"):
    similar sets must share one of their rarest items, so sets are joined only on those and very common
    items generate no candidates. Candidates must also share a MinHash band. Only that step can cause
    false negatives: about 1 in 300 at a similarity of 3/5, and fewer above. Large candidate groups are
    compared in blocks. Identical sets are deduplicated first, and no set is ever collected.

    Args:
        members: a materialized DataFrame of distinct (owner, item) rows.
        min_size: the minimum number of items an owner must have.

    Returns:
        owner, other_owner (the greater of the two), and their exact `shared` item count and `similarity`.
    """
    owners = _assign_set_ids(members, min_size)
    canonical = owners.filter("owner = set_id")
    distinct_sets = members.join(canonical.drop("bits"), "owner")
    item_frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    items = materialize(
        join_aggregated(distinct_sets.drop("owner"), item_frequencies, "item"),
        "set_items",
    )

    matches = _verify_candidates(
        _generate_candidate_pairs(items, canonical.select("set_id", "bits"), threshold),
        items,
        threshold,
    )
    exact_matches = (
        owners.filter("owner != set_id")
        .selectExpr("set_id", "set_id", "size", "1D")
        .distinct()
    )
    set_owners = owners.select("set_id", "owner")
    return (
        matches.union(exact_matches)
        .join(set_owners, "set_id")
        .join(prefix_columns(set_owners, "other"), "other_set_id")
        .filter("set_id != other_set_id OR owner < other_owner")
        .selectExpr(
            "least(owner, other_owner) AS owner",
            "greatest(owner, other_owner) AS other_owner",
            "shared",
            "similarity",
        )
    )


def _assign_set_ids(members: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set `size`, bitmap (`bits`) and `set_id`, the smallest owner with the same set."""
    fingerprints = members.groupBy("owner").agg(
        set_fingerprint("item").alias("fingerprint"),
        parity_bitmap("item", BITMAP_WORDS).alias("bits"),
    )
    fingerprints = fingerprints.filter(col("fingerprint.size") >= min_size)
    set_ids = fingerprints.groupBy("fingerprint").agg(F.min("owner").alias("set_id"))
    owners = join_aggregated(fingerprints, set_ids, "fingerprint")
    return materialize(
        owners.select("owner", "set_id", "fingerprint.size", "bits"), "set_owners"
    )


def _generate_candidate_pairs(
    items: DataFrame, bitmaps: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs of sets that could reach `threshold`, with the smaller set first."""
    numerator, denominator = threshold.as_integer_ratio()
    ranked = add_running_counts(
        items, ["set_id"], ["frequency", "item"], position=row_number()
    )
    with_suffix_size = ranked.withColumn("rest", expr("size - position + 1"))
    sets = _find_shared_bands(ranked).join(bitmaps, "set_id")
    blocking_keys = _explode_blocking_keys(
        with_suffix_size.filter(f"rest * {denominator} >= size * {numerator}"), sets
    )

    # Positional filter: at the first shared item, the suffix size (`rest`) is an upper bound on the overlap.
    total_size = col("size") + col("other_size")
    bitmap_distance = hamming_distance(col("bits"), col("other_bits"), BITMAP_WORDS)
    pairs = (
        pairs_in_blocks(blocking_keys, "point", "set_id", SETS_PER_BLOCK)
        .filter(
            least("rest", "other_rest") * (denominator + numerator)
            >= total_size * numerator
        )
        .filter(
            bitmap_distance * (denominator + numerator)
            <= total_size * (denominator - numerator)
        )
    )
    sets = expr("(size, set_id)"), expr("(other_size AS size, other_set_id AS set_id)")
    return pairs.select(
        least(*sets)["set_id"].alias("set_id"),
        greatest(*sets)["set_id"].alias("other_set_id"),
        total_size.alias("both_sizes"),
    ).distinct()


def _find_shared_bands(items: DataFrame) -> DataFrame:
    """Return the MinHash `bands` each set shares with another set; unique bands cannot yield candidates.

    Each set's rows should be co-located, or every task shuffles a full signature for that set.
    """
    signatures = items.groupBy("set_id").agg(
        minhash_bands("item", BANDS, HASHES_PER_BAND).alias("bands")
    )
    bands = materialize(signatures, "signatures").select(
        "set_id", explode("bands").alias("band")
    )
    shared_bands = join_aggregated(
        bands, bands.groupBy("band").count().filter("count > 1"), "band", "left_semi"
    )
    return shared_bands.groupBy("set_id").agg(collect_list("band").alias("bands"))


def _explode_blocking_keys(prefix_items: DataFrame, sets: DataFrame) -> DataFrame:
    """Explode each row by its set's `bands`, hashing item and band into the blocking key `point`."""
    banded = join_aggregated(prefix_items, sets, "set_id").drop("frequency", "position")
    banded = materialize(banded, "rarest_items").withColumn("band", explode("bands"))
    return banded.select(
        xxhash64("item", "band").alias("point"), "set_id", "size", "rest", "bits"
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    set_items = items.select("set_id", "item")
    return (
        candidates.join(set_items, "set_id")
        .join(
            set_items.toDF("other_set_id", "item"),
            ["other_set_id", "item"],
            "left_semi",
        )
        .groupBy("set_id", "other_set_id", "both_sizes")
        .agg(count("*").alias("shared"))
        .filter(f"shared * {denominator} >= (both_sizes - shared) * {numerator}")
        .selectExpr(
            "set_id",
            "other_set_id",
            "shared",
            "shared / (both_sizes - shared) AS similarity",
        )
    )
