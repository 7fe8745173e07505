"""Corpus table helpers, and hash keys for documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from matinee.operators.bloom import split_by_bloom_filter

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Assumes rows of a few numeric columns, which keeps a broadcast under 100 MB.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read `<source>/<name>.parquet`, which is expected to have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold`; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def text_key() -> Column:
    """Return a 128-bit hash of `text`, treating null as empty."""
    return _hash_text(coalesce("text", lit("")))


def row_key() -> Column:
    """Return a non-null 128-bit hash of `doc_id` and `text`."""
    doc_id = coalesce(col("doc_id").cast("string"), lit("?"))
    return _hash_text(concat_ws(":", doc_id, "text"))


def with_doc_keys(docs: DataFrame) -> DataFrame:
    """Select each document's `doc_id` and `text`, and add its `row_key` and `text_key`."""
    return docs.select(
        "doc_id", row_key().alias("row_key"), text_key().alias("text_key"), "text"
    )


def pack_docs(docs: DataFrame) -> DataFrame:
    """Pack each document into a `doc` struct alongside its `row_key` to avoid column name collisions."""
    return docs.select(row_key().alias("row_key"), struct("*").alias("doc"))


def deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one row per `text_key`, with the minimum `node` and the row count as `copies`."""
    return rows.groupBy("text_key").agg(
        F.min("node").alias("node"), count("*").alias("copies")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its count is at most `BROADCAST_ROWS`.

    Intended for lookup tables such as labels. Avoid it for tables with a row for most documents,
    since the driver builds every broadcast and retains it until its plan is garbage collected.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_texts(keyed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a materialized DataFrame by `row_key`, deduplicating documents to avoid fan-out."""
    texts, _ = split_by_bloom_filter(
        docs.select(row_key().alias("row_key"), "text"), keyed_df, "row_key"
    )
    texts = texts.join(
        keyed_df.select("row_key"), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    return keyed_df.join(texts, "row_key")


def _hash_text(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))
