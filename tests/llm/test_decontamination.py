"""Test the positional index and contamination report against a brute-force scan."""

import re

import pytest

from matinee.llm import corpus
from matinee.llm.decontamination import OverlapConfig, drop_contaminated, measure
from matinee.llm.postings import WORD_PATTERN, PositionalIndex
from tests.compare import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple]:
    ngrams = set()
    for item_id, text in items:
        words = re.findall(WORD_PATTERN, lower_ascii(text))
        ngrams |= {
            (item_id, tuple(words[i : i + ngram_size]))
            for i in range(max(len(words) - ngram_size + 1, bool(words)))
        }
    report = []
    for doc_id, text in enumerate(texts):
        words = tuple(re.findall(WORD_PATTERN, lower_ascii(text)))
        matches = [
            (item_id, i, len(ngram))
            for item_id, ngram in ngrams
            for i in range(len(words))
            if words[i : i + len(ngram)] == ngram
        ]
        n_hit = len(
            {start + offset for _, start, length in matches for offset in range(length)}
        )
        matched_ids = sorted({item_id for item_id, *_ in matches} - {None})
        report.append(
            (
                doc_id,
                len(words),
                n_hit,
                matched_ids,
                n_hit > 0 and 20 * n_hit >= len(words),
            )
        )
    return report


@pytest.mark.parametrize("syllables, window", [("ba ke lo mi nu ra", 13), ("a", 5)])
def test_contamination_report_matches_brute_force(table, rng, syllables, window):
    items = [
        (item_id, generate_text(rng, rng.randint(4, 30), syllables))
        for item_id in range(8, 20)
    ]
    texts = [*EDGE_CASE_TEXTS, "ünï", f"{generate_text(rng, 20_000)} {items[0][1]}"]
    for _, text in items * 3:
        excerpt = (
            rng.choice([" ", ", ", "-\n"])
            .join(text.split()[rng.randrange(3) :])
            .upper()
        )
        texts.append(f"{generate_text(rng, rng.randrange(400), syllables)}({excerpt})")
    items += [
        items[0],
        (30, items[1][1]),
        (31, None),
        (32, "?!"),
        (33, "Ünï"),
        (34, "never seen"),
        (None, "word"),
    ]
    docs_df = add_conflicting_columns(table(enumerate(texts)), "term", "n_hit")
    benchmark_df = add_conflicting_columns(table(items, ITEM_SCHEMA), "words")
    report_df = measure(docs_df, benchmark_df, OverlapConfig(window)).select(
        "doc_id", "n_words", "n_hit", "items", "contaminated"
    )
    assert rows(report_df) == brute_force_contamination(texts, items, window)


def test_persisted_index_supports_exact_and_proximity_search(table, output):
    texts = [
        "so the rare old fox ran",
        "the rare very old fox",
        "the rare fox old",
        "the rare a b old fox",
    ]
    docs_df = table(enumerate([*texts, "the old fox"]))
    PositionalIndex.build(docs_df, output)
    index = PositionalIndex.open(docs_df, output)
    phrases_df = table(
        [(["the", "rare", "old", "fox"],), ([],), (None,)], "phrase array<string>"
    )
    assert rows(index.search(phrases_df).select("start", "exact")) == [(1, True)]
    assert rows(index.search(phrases_df, slop=1).select("start", "exact")) == [
        (0, False),
        (0, False),
        (1, True),
    ]


def test_drops_docs_at_five_percent_overlap_with_null_or_duplicate_ids(table):
    contaminated = "secret" + " filler" * 19
    clean = "secret" + " filler" * 20
    docs_df = add_conflicting_columns(
        table(
            [
                (None, contaminated),
                (None, clean),
                (1, contaminated),
                (1, clean),
                (1, clean),
                (2, None),
            ]
        )
    )
    clean_df = drop_contaminated(docs_df, table([(0, "Secret")], ITEM_SCHEMA))
    assert clean_df.schema == docs_df.schema
    assert rows(clean_df.select("doc_id", "text")) == [
        (None, clean),
        (1, clean),
        (1, clean),
        (2, None),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_matching_is_case_insensitive_for_ascii_only(
    table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    items = [(1, "ΟΔΟΣ Alpha"), (2, "État İs"), (3, "kelvin")]
    texts = [
        "ΟΔΟΣ.ALPHA",
        "οδος alpha",
        "ÉTAT İS",
        "état İs",
        "\N{KELVIN SIGN}elvin",
        "KELVIN_kelvin",
    ]
    report_df = measure(table(enumerate(texts)), table(items, ITEM_SCHEMA))
    assert rows(
        report_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    ) == brute_force_contamination(texts, items, 13)


def test_empty_tables(table):
    assert measure(table([]), table([(0, "a b")], ITEM_SCHEMA)).isEmpty()
    assert rows(
        measure(table([(1, "a b")]), table([], ITEM_SCHEMA)).drop("row_key")
    ) == [(1, 2, 0, [], [], False)]
