"""Byte-level BPE encoding without replaying the merges.

Two tokens are compatible if running BPE on their concatenated bytes yields the same two tokens. The
encoding of a piece of text is the unique segmentation in which all adjacent tokens are compatible.
One Aho-Corasick scan finds the longest token at each byte; a backtracking search starts from those
and falls back to shorter ones. Since each prefix has only one such segmentation, the search visits
every byte about once, so it runs in linear time even on a million-byte piece.

What the split pattern counts as a letter or digit depends on the Unicode version of the `regex`
module. A library on an older Unicode version may split newer characters differently.
"""

import base64
import os
from array import array
from collections.abc import Callable, Hashable
from functools import lru_cache
from math import inf
from pathlib import Path
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from matinee.llm.fragments import Fragments
from matinee.operators.batches import Columns, derive_columns, lists

# Pre-tokenization pattern for the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k"
# Each cache entry takes about 150 bytes.
MAX_CACHE_ENTRIES = 300_000
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_PIECE_LENGTH = 64

_DECODED_SCHEMA = "token_ids array<int>, decoded binary"
_find_pieces = regex.compile(SPLIT_PATTERN).findall


class Tokenizer:
    """A BPE tokenizer over ranked tokens, stored as Latin-1 strings with one character per byte.

    Only the ranks are serialized to tasks; each worker builds its lookup tables on first use.
    """

    def __init__(self, ranks: dict[bytes, int], name: str = ""):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.name = name
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._encoder: _Encoder | None = None
        self._spellings: pa.Array | None = None

    @classmethod
    def load(
        cls, name: str = DEFAULT_VOCABULARY, directory: str | None = None
    ) -> "Tokenizer":
        """Load `<directory>/<name>.tiktoken`; `directory` defaults to the TOKENIZER_DIR environment variable."""
        lines = (
            (Path(directory or os.environ["TOKENIZER_DIR"]) / f"{name}.tiktoken")
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, name
        )

    def ranks(self) -> dict[bytes, int]:
        return {token.encode("latin-1"): rank for token, rank in self._ranks.items()}

    def encode(self, text: str | None) -> np.ndarray:
        """Return the token ids of a text, or an empty array for null."""
        return self.encode_all(pa.array([text], pa.string())).values.to_numpy()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Python encodes only distinct fragments; Arrow assembles the result."""
        self._encoder = self._encoder or _get_encoder(
            tuple(self._ranks), tuple(self._ranks.values())
        )
        fragments = Fragments(texts)
        packed = pa.array(
            self._encoder.pack_all(fragments.distinct), pa.large_binary()
        ).take(fragments.order)
        _, offsets, ids = packed.buffers()
        ends = (
            np.frombuffer(offsets, np.int64, len(packed) + 1)[fragments.first]
            // np.int32().nbytes
        )
        return lists(np.frombuffer(ids or b"", np.int32, ends[-1]), np.diff(ends))

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or null if the list is null or contains an unknown id."""
        if self._spellings is None:
            tokens = {
                rank: token.encode("latin-1") for token, rank in self._ranks.items()
            }
            self._spellings = pa.array(
                [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
            )
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        sizes = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        decoded = pc.binary_join(
            lists(self._spellings.take(pc.if_else(in_range, ids, None)), sizes), b""
        )
        return pc.if_else(token_ids.is_valid(), decoded, None)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace `text` with its `token_ids` in each row, without a shuffle.

    A null or empty text has no tokens, and special token strings are encoded as ordinary text.
    Other columns pass through, except an existing `token_ids` column.
    """
    return derive_columns(
        docs,
        ["text"],
        lambda texts: [tokenizer.encode_all(texts)],
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, replacing any existing column of that name.

    The result is binary because a truncated list of ids may end mid-character. A null list, or one
    with a null or unknown id, decodes to null.
    """
    return derive_columns(
        encoded,
        ["token_ids"],
        lambda ids: [ids, tokenizer.decode(ids)],
        _DECODED_SCHEMA,
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply `encode` and `decode` in one pass, transferring the ids between Python and the JVM only once."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        token_ids = tokenizer.encode_all(texts)
        return token_ids, tokenizer.decode(token_ids)

    return derive_columns(docs, ["text"], encode_and_decode, _DECODED_SCHEMA)


class _Encoder:
    """Encodes text as packed 32-bit token ids."""

    def __init__(self, ranks: dict[str, int]):
        self._ranks = ranks
        self._automaton = ahocorasick.Automaton()
        for token in ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._shorter = BoundedCache(self._longest_prefix)
        self._histories = BoundedCache(self._merge_history)
        self._compatible = BoundedCache(self._stay_apart)
        self._fragments = BoundedCache(self._pack_fragment, MAX_CACHED_WORDS)
        self._pieces = BoundedCache(self._pack_piece)

    def pack_all(self, fragments: list[str]) -> list[bytes]:
        return list(map(self._fragments.__getitem__, fragments))

    def _pack_fragment(self, fragment: str) -> bytes:
        if fragment.removeprefix(" ").isalpha():
            return self._pack_piece(fragment)
        return b"".join(map(self._pieces.__getitem__, _find_pieces(fragment)))

    def _pack_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._divide(data)
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def _divide(self, data: str) -> list[str]:
        size = len(data)
        longest_match = [""] * (size + 1)
        for end, (offset, token) in self._automaton.iter(data):
            longest_match[end - offset] = token
        tokens = []
        position = 0
        candidate = longest_match[0]
        while position < size:
            if not candidate:
                last_token = tokens.pop()
                position = position - len(last_token)
                candidate = self._shorter[last_token]
            elif not tokens or self._compatible[tokens[-1], candidate]:
                tokens.append(candidate)
                position += len(candidate)
                candidate = longest_match[position]
            else:
                candidate = self._shorter[candidate]
        return tokens

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check compatibility: replay both tokens' merges and verify no cross-boundary merge takes priority."""
        left = iter(self._histories[pair[0]])
        right = iter(self._histories[pair[1]])
        (left_rank, _, tail), (right_rank, head, _) = next(left), next(right)
        while True:
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return (tail, head) == pair
            if left_rank <= right_rank:
                left_rank, _, tail = next(left)
            else:
                right_rank, head, _ = next(right)

    def _merge_history(self, token: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) for each step of merging the token's bytes."""
        parts, history = list(token), []
        while True:
            ranks = [
                self._ranks.get(merged, inf)
                for merged in map(str.__add__, parts, parts[1:])
            ]
            rank = min(ranks, default=inf)
            history.append((rank, parts[0], parts[-1]))
            if rank == inf:
                return history
            index = ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


@lru_cache(maxsize=2)
def _get_encoder(tokens: tuple[str, ...], ranks: tuple[int, ...]) -> _Encoder:
    """Return a per-worker encoder, so all of the worker's tasks share its caches."""
    return _Encoder(dict(zip(tokens, ranks)))


class BoundedCache(dict):
    """Memoises a single-argument function, with limits on entry count and key length."""

    def __init__(
        self, function: Callable[[Any], Any], max_entries: int = MAX_CACHE_ENTRIES
    ):
        self._function = function
        self._entries = max_entries

    def __missing__(self, key: Hashable) -> Any:
        result = self._function(key)
        if len(key) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= self._entries:
                self.clear()
            self[key] = result
        return result
