"""Jobs that run each corpus operator on the tables under a source path, with production settings.

For large outputs, jobs report the size and digest, which can be compared between runs or against
another implementation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from matinee.llm import (
    bpe,
    chat,
    decontamination,
    language,
    near_duplicates,
    repeats,
    search,
    sharding,
    toxicity,
)
from matinee.llm.corpus import broadcast_if_small, in_fold, read_table
from matinee.llm.token_ledger import TokenLedger, count_tokens, inserted
from matinee.sources.scratch import materialize
from matinee.sources.store import Store

__all__ = [
    "document_languages",
    "toxicity_scores",
    "near_duplicate_groups",
    "add_token_counts",
    "chat_transcripts",
    "shard_assignment",
    "repeated_passages",
    "nearest_embeddings",
    "benchmark_contamination",
    "token_round_trip",
]

# The fold held out from each model's training data, as (number of folds, fold index).
LANGUAGE_HOLD_OUT = (5, 0)
TOXICITY_HOLD_OUT = (4, 2)
REPORTED_SIMILARITY = near_duplicates.Similarity(threshold=0.85)
COUNTED_VOCABULARIES = ("byte_bpe_50k", "byte_bpe_multi_50k")
SHARDS = 16
QUANTIZATION = 256
QUERY_SPACING = 50
NEIGHBOURS = 5


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train on an 80% split of the documents, then predict every document's language from its text."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", in_fold(*LANGUAGE_HOLD_OUT)
    )
    model = language.train(docs.filter("NOT held_out AND doc_id IS NOT NULL"))
    return language.detect_language(docs.select("doc_id", "held_out", "text"), model)


def train_toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Train on a 75% split of the labelled documents. Conflicting labels resolve to toxic."""
    labels = read_table(spark, source, "labels").filter(~in_fold(*TOXICITY_HOLD_OUT))
    labels = materialize(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    return toxicity.train(docs.join(broadcast_if_small(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity; `predicted` uses a global threshold, `rejected` a per-language one."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    return toxicity.flag_toxic_docs(docs, train_toxicity_model(spark, source)).select(
        "doc_id",
        in_fold(*TOXICITY_HOLD_OUT).alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with shingle Jaccard similarity of at least 0.85, keyed by each group's minimum id."""
    groups = near_duplicates.find_groups(
        read_table(spark, source, "documents"), REPORTED_SIMILARITY
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def add_token_counts(
    spark: SparkSession, source: str, output: str | None = None, batch: int = 0
) -> DataFrame:
    """Add the documents' token counts to the published totals, unless `batch` is already committed."""
    tokenizers = [bpe.Tokenizer.load(name) for name in COUNTED_VOCABULARIES]
    docs = read_table(spark, source, "documents").select("source", "lang", "text")
    ledger = TokenLedger(Store(spark, output)["token_totals"])
    ledger.commit(batch, inserted(count_tokens(docs, tokenizers)))
    return ledger.totals()


def chat_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Render every conversation as training text, with the spans that count towards the loss."""
    return chat.render_conversations(
        chat.turns_to_events(read_table(spark, source, "conversations"))
    )


def shard_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Shuffle the documents into 16 shards whose row counts differ by at most one."""
    sharded_docs = sharding.assign_shards(
        read_table(spark, source, "documents").select("doc_id", "text"), SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove all repeated 35-word passages, and report word counts and a digest of each remaining text."""
    cleaned_docs = repeats.remove_repeats(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("kept_text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned_docs.select(
        "doc.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top five neighbours by quantized inner product for every 50th `vec_id`, excluding itself."""
    embeddings = read_table(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", QUANTIZATION).alias("vector")
    )
    return search.top_k(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matching items."""
    contamination = decontamination.measure(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids = array_join(array_sort(col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("bigint").alias("n_near_items"),
    )


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and the decoded text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, bpe.Tokenizer.load()).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
