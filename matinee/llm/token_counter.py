"""Count tokens for multiple vocabularies in a single pass over the text bytes."""

from array import array
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken

from matinee.llm import bpe
from matinee.llm.fragments import Fragments


class TokenCounter:
    """Count a text's tokens by summing the cached counts of its fragments.

    On a cache miss, short fragments are encoded with tiktoken, which is fastest for them. Long ones
    use the tokenizers directly, which run in linear time. Both produce the same token ids.
    """

    def __init__(self, tokenizers: Sequence[bpe.Tokenizer]):
        self._tokenizers = tokenizers

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return token counts with a row per text and a column per tokenizer. Null text counts as 0."""
        fragments = Fragments(texts)
        packed_counts = b"".join(map(self._fragments.__getitem__, fragments.distinct))
        counts = np.frombuffer(packed_counts, np.int32).reshape(
            len(fragments.distinct), len(self._tokenizers)
        )
        prefix_sums = np.pad(
            counts.take(fragments.order, axis=0).cumsum(axis=0), [(1, 0), (0, 0)]
        )
        return np.diff(prefix_sums[fragments.first], axis=0)

    @cached_property
    def _fragments(self) -> bpe.BoundedCache:
        return bpe.BoundedCache(self._pack, bpe.MAX_CACHED_WORDS)

    @cached_property
    def _libraries(self) -> list[tiktoken.Encoding]:
        return [
            tiktoken.Encoding(
                tokenizer.name,
                pat_str=bpe.SPLIT_PATTERN,
                mergeable_ranks=tokenizer.ranks(),
                special_tokens={},
            )
            for tokenizer in self._tokenizers
        ]

    def _pack(self, fragment: str) -> bytes:
        if len(fragment) <= bpe.MAX_CACHED_PIECE_LENGTH:
            counts = [
                len(encoding.encode_ordinary(fragment)) for encoding in self._libraries
            ]
        else:
            counts = [len(tokenizer.encode(fragment)) for tokenizer in self._tokenizers]
        return array("i", counts).tobytes()
