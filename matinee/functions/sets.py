"""Aggregates that compute fixed-size set signatures without collecting the elements."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)


def set_fingerprint(*element_cols: str) -> Column:
    """Aggregate deduplicated elements into a count and an order-independent 128-bit hash."""
    return struct(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(1), *element_cols)).alias("high"),
        bit_xor(xxhash64(lit(2), *element_cols)).alias("low"),
    )


def minhash_bands(element_col: str, num_bands: int, hashes_per_band: int) -> Column:
    """Aggregate elements into one MinHash LSH key per band.

    Sets with Jaccard similarity s match in a given band with probability s ** hashes_per_band.
    """
    minhash_exprs = [
        f"min(xxhash64({seed}, {element_col}))"
        for seed in range(num_bands * hashes_per_band)
    ]
    return array(
        *(
            expr(f"xxhash64({', '.join(minhash_exprs[band::num_bands])})")
            for band in range(num_bands)
        )
    )


def parity_bitmap(element_col: str, num_words: int) -> Column:
    """Aggregate deduplicated elements into a bitmap in which each element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets'
    symmetric difference (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity
    Joins with Bitwise Operations").
    """
    bit_index = f"pmod(hash({element_col}), {64 * num_words})"
    word_exprs = (
        f"bit_xor(if({bit_index} DIV 64 = {word}, shiftleft(1L, {bit_index}), 0))"
        for word in range(num_words)
    )
    return array(*map(expr, word_exprs))


def hamming_distance(
    left_bitmap: Column, right_bitmap: Column, num_words: int
) -> Column:
    return sum(
        bit_count(left_bitmap[word].bitwiseXOR(right_bitmap[word]))
        for word in range(num_words)
    )
