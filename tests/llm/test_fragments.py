"""Test that splitting texts into fragments does not change their pre-tokenization."""

from itertools import pairwise, product

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm.bpe import SPLIT_PATTERN
from matinee.llm.fragments import Fragments

pretokenize = regex.compile(SPLIT_PATTERN).findall


def get_fragments(texts: list[str | None]) -> list[list[str]]:
    fragments = Fragments(pa.array(["sliced away", *texts], pa.string())[1:])
    return [
        [fragments.distinct[i] for i in fragments.order[start:end]]
        for start, end in pairwise(fragments.first)
    ]


def assert_same_pretokens(texts: list[str | None]) -> None:
    for text, fragments in zip(texts, get_fragments(texts), strict=True):
        assert [
            pretoken for fragment in fragments for pretoken in pretokenize(fragment)
        ] == pretokenize(text or "")


def test_splits_text_into_words_and_punctuation():
    assert get_fragments(["So, it's\n\nhere.", None]) == [
        ["So", ",", " it", "'s", "\n", "\n", "here", "."],
        [],
    ]


def test_preserves_pretokens_for_all_short_character_class_combinations():
    assert_same_pretokens(
        ["".join(characters) for characters in product("s'0. \n\x1c\xa0é", repeat=5)]
    )


def test_preserves_pretokens_for_consecutive_whitespace():
    whitespace = regex.findall(r"\s", "".join(map(chr, range(0xD800))))
    assert_same_pretokens(
        [
            f"a {first}{second}{suffix}"
            for first in " \n"
            for second in whitespace
            for suffix in ("", "b")
        ]
    )


@given(st.lists(st.none() | st.text() | st.text("'sdlR 01-.\n\t\x85　é霧"), max_size=5))
@settings(deadline=None, max_examples=300)
def test_adjacent_texts_are_split_independently(texts):
    assert_same_pretokens(texts)
