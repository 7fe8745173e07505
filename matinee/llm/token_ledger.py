"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

All measures are additive, so a batch reads only its own rows and the small totals table, and never
recounts the corpus. The batch id is committed together with the totals that include the batch.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, least, lit, zeroifnull

from matinee.llm.bpe import Tokenizer
from matinee.llm.token_counter import TokenCounter
from matinee.operators.batches import Columns, derive_columns
from matinee.operators.reshape import union_all
from matinee.sources.scratch import materialize, scratch_scope
from matinee.sources.store import Table

GROUP = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_LAST_BATCH_KEY = "last_batch"


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count tokens, returning one row per document and tokenizer.

    `text` is replaced by tokenizer_version, n_tokens and n_bytes. Null text is treated as empty.
    Other columns pass through unless they have one of those three names.
    """
    counter = TokenCounter(tokenizers)
    versions = [tokenizer.name for tokenizer in tokenizers]

    def count_batch(texts: pa.Array) -> Columns:
        byte_counts = pc.binary_length(texts).fill_null(0).to_pylist()
        token_counts = counter.count(texts).tolist()
        return [
            [
                [(*entry, n_bytes) for entry in zip(versions, row)]
                for row, n_bytes in zip(token_counts, byte_counts)
            ]
        ]

    schema = "n_tokens array<struct<tokenizer_version: string, n_tokens: bigint, n_bytes: bigint>>"
    doc_counts = derive_columns(
        docs.drop("tokenizer_version", "n_bytes"), ["text"], count_batch, schema
    )
    return doc_counts.select("*", inline("n_tokens")).drop(doc_counts["n_tokens"])


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents. Duplicate rows count as separate documents."""
    return _apply_sign(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for documents previously inserted with these counts."""
    return _apply_sign(counts, -1)


def compute_revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that correct documents' counts or move them to another group."""
    return deleted(before).unionByName(inserted(after))


class TokenLedger:
    """The published token totals. A null source, language or version is a valid grouping key."""

    def __init__(self, table: Table):
        self.table = table

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        return self.table.tags().get(_LAST_BATCH_KEY, -1)

    def totals(self) -> DataFrame:
        """Return the measures of each group with at least one document."""
        return self.table.read()

    def commit(self, batch_id: int, *deltas: DataFrame) -> bool:
        """Apply the deltas as batch `batch_id`. Return True if applied, False if already committed.

        Batch ids start at 0, as in a streaming query. Commits are idempotent, so a job can retry
        after any failure. Skipping an id, or subtracting more than a group holds, raises
        ValueError and leaves the totals unchanged.
        """
        next_batch_id = self.last_batch() + 1
        if batch_id < next_batch_id:
            return False
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be committed before batch {batch_id}"
            )
        entries = union_all([*deltas, *([self.totals()] if next_batch_id else [])])
        totals = entries.groupBy(*GROUP).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        with scratch_scope(entries.sparkSession):
            totals = materialize(totals, "totals")
            is_invalid = (least(*MEASURES) < 0) | (col("n_docs") == 0) & (
                greatest(*MEASURES) > 0
            )
            if invalid_group := totals.filter(is_invalid).first():
                raise ValueError(
                    f"batch {batch_id} takes out counts that were never added, leaving {invalid_group}"
                )
            self.table.replace(
                totals.filter("n_docs > 0"), tags={_LAST_BATCH_KEY: batch_id}
            )
        return True


def _apply_sign(counts: DataFrame, sign: int) -> DataFrame:
    counts = counts.withColumn("n_docs", lit(1))
    return counts.select(
        *GROUP,
        *((sign * zeroifnull(name)).cast("bigint").alias(name) for name in MEASURES),
    )
