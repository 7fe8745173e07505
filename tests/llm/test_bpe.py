"""Test byte-level BPE against tiktoken and verify encode/decode round trips."""

import base64
import os
import time
import unicodedata
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import bpe
from matinee.llm.token_counter import TokenCounter
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

pytestmark = pytest.mark.usefixtures("tokenizer")


@cache
def both(name: str = bpe.DEFAULT_VOCABULARY) -> tuple[bpe.Tokenizer, tiktoken.Encoding]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken").read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Tokenizer.load(name), reference


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
@given(
    text=st.text()
    | st.text("aeinst", min_size=30)
    | st.text("'sdl 01-=.\n\t\x1c\x85\xa0é霧")
)
@settings(deadline=None, max_examples=500)
def test_token_ids_match_tiktoken(name, text):
    encoder, reference = both(name)
    assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


def test_token_counts_match_tiktoken_for_multiple_vocabularies(rng):
    tokenizers, references = zip(both(), both("byte_bpe_multi_50k"))
    counter = TokenCounter(tokenizers)
    random_texts = [
        "".join(rng.choices("'sdl  01-.\n\t\x1c\x85\xa0é霧", k=40)) for _ in range(500)
    ]
    texts = ["", " ", None, "x " + "ab" * 2000, generate_text(rng, 5000), *random_texts]
    expected = [
        [len(reference.encode_ordinary(text or "")) for reference in references]
        for text in texts
    ]
    assert counter.count(pa.array(texts)).tolist() == expected
    assert counter.count(pa.array(["", None])).tolist() == [[0, 0], [0, 0]]


def test_assigned_code_points_match_tiktoken():
    encoder, reference = both()
    code_points = [
        cp for cp in range(0xF0000) if unicodedata.category(chr(cp)) not in ("Cn", "Cs")
    ]
    for start in range(0, len(code_points), 4096):
        text = "".join(
            f"{chr(cp)}'s  {chr(cp)}" for cp in code_points[start : start + 4096]
        )
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text), hex(
            code_points[start]
        )


@pytest.mark.parametrize("unit", ["a", "-", " ", "ab", "0", "霧", "thethat"])
def test_long_runs_encode_correctly_in_linear_time(unit):
    encoder, reference = both()
    assert encoder.encode(unit * 3001).tolist() == reference.encode_ordinary(
        unit * 3001
    )
    start_time = time.process_time()
    encoder.encode(unit * (200_000 // len(unit)))
    assert time.process_time() - start_time < 10


def test_encode_decode_round_trip_is_lossless(table, tokenizer, rng):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "<|endoftext|>",
        "same",
        "same",
        generate_text(rng, 100_000),
    ]
    docs_df = add_conflicting_columns(table(enumerate(texts)), "token_ids", "decoded")
    actual = rows(
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).select(
            "doc_id", "token_ids", "decoded"
        )
    )
    assert actual == [
        (i, both()[1].encode_ordinary(text or ""), (text or "").encode())
        for i, text in enumerate(texts)
    ]
    assert (
        rows(
            bpe.round_trip(docs_df, tokenizer).select("doc_id", "token_ids", "decoded")
        )
        == actual
    )
    assert bpe.decode(bpe.encode(table([]), tokenizer), tokenizer).isEmpty()


def test_unknown_ids_decode_to_null(table, tokenizer):
    ids_df = table(
        enumerate([None, [None], [-1], [64, 10**6], [64, 127]]),
        "doc_id bigint, token_ids array<int>",
    )
    assert rows(bpe.decode(ids_df, tokenizer).select("decoded")) == [(None,)] * 4 + [
        (b"a\xc3",)
    ]
