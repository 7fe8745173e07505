"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

Row number r maps to position p = permute(r), which is slot p div n_shards of shard p mod n_shards.
Shard sizes therefore differ by at most one row, slots are contiguous, and a row's location can be
computed from the seed and the row count. Only DataFrame functions are used.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from matinee.sources.scratch import materialize

FEISTEL_ROUNDS = 8
# Over half of the Feistel domain is valid row numbers, so at most 1 walk in 2**128 exceeds this limit.
MAX_CYCLE_WALK_STEPS = 128
# `monotonically_increasing_id` stores the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame, n_shards: int, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `row_number`, `shard` and `slot` to every row, replacing existing columns of those names.

    Rows are numbered by `key`, nulls first, and then by a hash of all their values, so the result
    does not depend on how the input is partitioned. Duplicate rows each get their own slot.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = _assign_row_numbers(df, key)
    permuted_df = numbered_df.withColumn(
        "slot", permute(col("row_number"), n_rows, seed)
    )
    passthrough_cols = df.drop("row_number", "shard", "slot").columns
    return permuted_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "row_number",
        (col("slot") % n_shards).cast("int").alias("shard"),
        expr(f"slot div {n_shards}").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one directory per shard under a new `path`. Files sorted by name are in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute(row_number: Column, n_rows: int, seed: int) -> Column:
    """Apply a pseudo-random permutation of the range [0, `n_rows`).

    The Feistel network permutes all values of the bit width that the range needs. Cycle walking
    reapplies it until the value is a valid row number (Black and Rogaway, "Ciphers with arbitrary
    finite domains").
    """
    bits = max(n_rows - 1, 1).bit_length()
    return aggregate(
        sequence(lit(1), lit(MAX_CYCLE_WALK_STEPS)),
        _feistel(row_number.cast("bigint"), bits, seed),
        lambda value, _: when(value < n_rows, value).otherwise(
            _feistel(value, bits, seed)
        ),
        lambda value: when(value < n_rows, value).otherwise(
            raise_error("the cycle walk did not end")
        ),
    )


def _feistel(value: Column, bits: int, seed: int) -> Column:
    low_bits = bits // 2
    high_bits = bits - low_bits

    def apply_round(state: Column, round_no: Column) -> Column:
        low = state.bitwiseAND(2**low_bits - 1)
        high = shiftright(state, low_bits)
        round_hash = xxhash64(lit(seed), round_no, low).bitwiseAND(2**high_bits - 1)
        return shiftleft(low, high_bits).bitwiseOR(high.bitwiseXOR(round_hash))

    return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, apply_round)


def _assign_row_numbers(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the rows with global row numbers, and the row count.

    Sort within balanced range partitions and add each partition's offset, so that no task processes
    more than its own partition.
    """
    row = struct("*")
    sorted_df = df.select(
        row.alias("row"), col(key).alias("key"), spark_partition_id().alias("origin")
    )
    sorted_df = (
        sorted_df.withColumn("content", xxhash64(col("row").cast("string")))
        # Duplicate rows are interchangeable, so salt them with the source partition id to reduce skew.
        .repartitionByRange("key", "content", "origin").sortWithinPartitions(
            "key", "content"
        )
    )
    materialized_df = materialize(
        sorted_df.select("row", monotonically_increasing_id().alias("place")), "ordered"
    )
    partition_id = shiftright("place", _ROW_BITS)
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id.cast("int")]
    row_number = offset + col("place").bitwiseAND(2**_ROW_BITS - 1)
    return materialized_df.select("row", row_number.alias("row_number")), offsets[-1]
