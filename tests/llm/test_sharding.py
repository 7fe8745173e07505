from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from matinee.llm.sharding import assign_shards, permute, write_shards
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, add_conflicting_columns


@pytest.mark.parametrize("total", [1, 2, 3, 64, 65, 1025])
def test_permutation_is_bijective(spark, total):
    assert rows(spark.range(total).select(permute(col("id"), total, seed=3))) == list(
        zip(range(total))
    )


def test_permutation_is_uniform_over_large_range_and_varies_by_seed(spark):
    total = 10**12 + 1
    positions = rows(
        spark.range(4000).select(*(permute(col("id"), total, seed) for seed in (0, 1)))
    )
    bucket_counts = Counter(position * 10 // total for position, _ in positions)
    assert (
        sorted(bucket_counts) == list(range(10)) and min(bucket_counts.values()) > 320
    )
    assert all(position != other_position for position, other_position in positions)


def test_slots_are_unique_and_independent_of_partitioning(table, configure):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "same")] * 150,
        *((i % 200, str(i)) for i in range(300)),
    ]
    docs = add_conflicting_columns(
        table(docs), "shard", "row", "key", "content", "place"
    )
    sharded_df = assign_shards(docs, 16)
    assert rows(sharded_df.drop("row_number", "shard", "slot")) == rows(
        docs.drop("shard")
    )
    assert rows(sharded_df.selectExpr("slot * 16 + shard")) == list(zip(range(458)))
    configure(
        {
            "spark.sql.shuffle.partitions": 11,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert rows(assign_shards(docs.repartition(5), 16)) == rows(sharded_df)


def test_shard_files_are_sorted_by_slot(table, output):
    write_shards(
        assign_shards(table((doc_id, "text") for doc_id in range(100)), 3), output
    )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_empty_table_has_no_slots(table):
    assert assign_shards(table([]), 16).isEmpty()
