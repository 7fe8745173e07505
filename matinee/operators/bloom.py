"""Bloom filters for excluding wide rows with no matching key before a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, explode, expr, get, lit, pmod, xxhash64

from matinee.sources.scratch import materialize

# Four keys per 64-bit word, each setting four bits, give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Cap the filter at 8 MB. Extra keys raise the false positive rate but never cause false negatives.
MAX_WORDS = 2**20


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in the materialized table `keys` and definite non-matches.

    Neither output is shuffled. The first includes a few false positives, which the caller's join resolves.
    """
    df = df.withColumn(key, _pushdown_barrier(key))
    might_match = might_contain(keys, key)
    return df.filter(might_match), df.filter(~might_match)


def might_contain(keys: DataFrame, *key: str) -> Column:
    """Return a null-safe predicate for `key` being in the materialized table `keys`, with rare false positives."""
    num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = pmod(xxhash64(*key), lit(num_words))
    bits = (
        expr(f"shiftleft(1L, hash({', '.join(key)}, {seed}) & 63)")
        for seed in range(BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    zero_words = keys.sparkSession.range(num_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        zero_words.union(keys.select(word_index, mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom = materialize(
        words.agg(expr("sort_array(collect_list(struct(word, bits))).bits AS words")),
        "bloom",
    )
    return get(bloom.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask


def _pushdown_barrier(col_name: str) -> Column:
    """Block predicate pushdown with a generator, so Spark does not inline a costly expression at each use."""
    return explode(array(col_name))
