"""Exact top-k search by inner product over sharded ball trees.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task
searches one shard for one block. Shards are searched in rounds of increasing size. After each round
the results are merged, and each query's kth score becomes its lower bound in all shards of the next
round. The bound prunes the tree from the root and filters out nearly all rows before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from matinee.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from matinee.operators.batches import expand_runs
from matinee.sources.scratch import materialize, materialize_with_cleanup

WAVE_GROWTH = 8

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x).

    Return null if the vector is null or has a null or non-finite component.
    """
    values = transform(embedding, lambda x: x.cast("double"))
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, *, shard_size: int = 8192
) -> DataFrame:
    """Return up to `k` top candidates per query as query_id, one-based rank, vec_id and score.

    Both inputs need a `vec_id` and an integer array `vector`; other columns are ignored. Rows where
    either is null are dropped, and shorter vectors are zero-padded. Ties go to the smaller id. A
    query never matches its own id; other duplicate rows are separate candidates, and queries with
    the same id share one ranking. `shard_size` only limits the work per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shards() -> DataFrame:
        (query_blocks, n_blocks), (vector_shards, n_shards) = _assign_partitions(
            queries, "block", shard_size
        ), _assign_partitions(vectors, "shard", shard_size)
        top_results = query_blocks.limit(0).selectExpr(
            "vec_id AS query_id", "0 AS rank", "vec_id", "0L AS score"
        )
        end_shard = 0
        while end_shard < n_shards:
            start_shard = end_shard
            end_shard = min(max(end_shard * WAVE_GROWTH, 1), n_shards)
            min_scores = top_results.filter(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            round_queries = query_blocks.join(min_scores, "vec_id", "left").withColumn(
                "shard", _each(start_shard, end_shard)
            )
            round_vectors = vector_shards.filter(
                col("shard").between(start_shard, end_shard - 1)
            ).withColumn("block", _each(0, n_blocks))
            tiles = round_queries.groupBy("shard", "block").cogroup(
                round_vectors.groupBy("shard", "block")
            )
            candidates = tiles.applyInArrow(
                lambda block, shard: _search_tile(block, shard, k), _RESULT_SCHEMA
            )
            top_results = materialize(
                _select_top_k(candidates.unionByName(top_results.drop("rank")), k),
                "best",
            )
        return top_results

    return materialize_with_cleanup(queries.sparkSession, "top_k", search_shards)


def _assign_partitions(
    df: DataFrame, partition_col: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Return the non-null rows with their partition id in `partition_col`, and the partition count."""
    df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    df = materialize(
        df.withColumn(partition_col, xxhash64(monotonically_increasing_id())),
        partition_col,
    )
    n_partitions = max(math.ceil(df.count() / partition_size), 1)
    return (
        df.withColumn(
            partition_col, pmod(partition_col, lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def _each(start: int, end: int) -> Column:
    return explode(sequence(lit(start), lit(end - 1)))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (block, shard)
    )
    min_scores = block["floor"].fill_null(NO_SCORE).to_numpy()
    search = TopKSearch(
        block["vec_id"].to_numpy(), _to_matrix(block["vector"], width), min_scores, k
    )
    if len(block) and len(shard):
        search.visit(
            BallTreeNode(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width))
        )
    query_idx, result_idx = np.nonzero(search.scores > NO_SCORE)
    columns = (
        search.query_ids[query_idx],
        search.ids[query_idx, result_idx],
        search.scores[query_idx, result_idx],
    )
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[expand_runs(pc.list_value_length(vectors).to_numpy())] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )
    return matrix
