"""Test substring deduplication against brute-force n-gram counting."""

from collections import Counter
from itertools import groupby

import pytest

from matinee.llm import corpus
from matinee.llm.repeats import RepeatConfig, remove_repeats
from tests.compare import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    mutate,
    generate_text,
    split_words,
    add_conflicting_columns,
)


def assert_matches_brute_force(
    table, texts: list[str | None], config: RepeatConfig
) -> None:
    documents = [split_words(text) for text in texts]
    size = config.window
    ngrams_by_doc = [
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for words in documents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    actual = sorted(
        remove_repeats(table(enumerate(texts)), config).collect(),
        key=lambda row: row.doc.doc_id,
    )
    for row, words, ngrams in zip(actual, documents, ngrams_by_doc, strict=True):
        repeated_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }
        runs = [
            list(run)
            for is_repeated, run in groupby(
                range(len(words)), repeated_positions.__contains__
            )
            if is_repeated
        ]
        assert row.repeats == [(run[0], run[-1] + 1) for run in runs]
        assert (row.n_words, row.n_removed) == (len(words), len(repeated_positions))
        assert split_words(row.kept_text) == [
            word for i, word in enumerate(words) if i not in repeated_positions
        ]


@pytest.mark.parametrize("block_size", [512, 3])
def test_removes_excerpts_duplicates_and_boilerplate(table, rng, block_size):
    passage = generate_text(rng, 120).split()
    original = generate_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        original.upper(),
        "la " * 35,
        "da " * 36,
        "tick tock " * 900,
    ]
    texts += [mutate(rng, original, 6) for _ in range(20)]
    for length in [*range(30, 45), *range(30, 100)]:
        start = rng.randrange(120 - length)
        excerpt = rng.choice([" ", "\n", " \t"]).join(passage[start : start + length])
        texts.append(
            f"{generate_text(rng, rng.randrange(40))} {excerpt} {generate_text(rng, rng.randrange(40))}"
        )
    repeated_passage = generate_text(rng, 35)
    texts.append(f"{repeated_passage} {generate_text(rng, 60_000)} {repeated_passage}")
    assert_matches_brute_force(table, texts, RepeatConfig(block_size=block_size))


@pytest.mark.parametrize("window, block_size", [(14, 10_000), (14, 40), (1, 512)])
def test_two_word_vocabulary_with_high_frequency_anchors(
    table, rng, window, block_size
):
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(90)]
    assert_matches_brute_force(table, [*texts, "c"], RepeatConfig(window, block_size))


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_handles_null_or_duplicate_ids_and_preserves_whitespace(
    table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    docs = [
        (None, "one\ttwo\n\na b c three"),
        (1, "x a b c"),
        (1, " a b "),
        (2, "d e f"),
        (2, "d e f"),
        (3, None),
    ]
    deduplicated_df = remove_repeats(
        add_conflicting_columns(table(docs), "repeats", "node", "n_words"),
        RepeatConfig(window=3),
    )
    assert rows(deduplicated_df.select("doc.doc_id", "kept_text")) == [
        (None, "one\ttwo\n\nthree"),
        (1, " a b "),
        (1, "x"),
        (2, ""),
        (2, ""),
        (3, None),
    ]


def test_empty_table_has_no_repeats(table):
    assert remove_repeats(table([])).isEmpty()
