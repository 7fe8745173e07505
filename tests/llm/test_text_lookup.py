"""Test that looking up a few texts does not shuffle the whole corpus."""

import pytest

from matinee.llm import corpus
from matinee.operators.bloom import split_by_bloom_filter
from matinee.sources.scratch import materialize
from tests.compare import rows
from tests.llm.texts import generate_text


def test_only_requested_texts_are_shuffled(table, rng, shuffled_bytes):
    texts = [generate_text(rng, 300) for _ in range(400)]
    docs_df = materialize(table(enumerate(texts)), "docs")
    keys_df = materialize(
        corpus.with_doc_keys(docs_df).filter("doc_id < 10").select("doc_id", "row_key"),
        "wanted",
    )
    joined_df = corpus.join_texts(keys_df, docs_df).select("doc_id", "text")
    assert shuffled_bytes(joined_df) < sum(map(len, texts)) / 10
    assert rows(joined_df) == list(enumerate(texts[:10]))


@pytest.mark.parametrize(
    "key_count, max_words, most", [(0, 1000, 0), (1000, 1000, 1100), (1000, 2, 10_000)]
)
def test_bloom_filter_split_preserves_rows_at_any_filter_size(
    spark, monkeypatch, key_count, max_words, most
):
    monkeypatch.setattr("matinee.operators.bloom.MAX_WORDS", max_words)
    ids_df = spark.range(10_000).selectExpr("nullif(id, 5000) AS id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        ids_df, spark.range(key_count), "id"
    )
    assert rows(candidates_df.union(unmatched_df)) == rows(ids_df)
    assert (
        candidates_df.filter(f"id < {key_count}").count() == key_count
        and candidates_df.count() <= most
    )
