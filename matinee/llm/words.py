"""Vectorized word tokenization and hashing on the UTF-8 bytes of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.operators.batches import expand_runs

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one element."""
    return hashes * _STEP + next_values


def to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one byte array, along with their offsets.

    Each text is padded with a space on both sides. Null text is treated as empty.
    """
    padded = pc.binary_join_element_wise("", texts.fill_null(""), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    return np.frombuffer(
        padded.buffers()[2] or b"", np.uint8, offsets[-1]
    ), offsets.astype(np.int64)


class Words:
    """A batch of texts tokenized into words: maximal runs of bytes not in `separators`.

    Word i is `data[starts[i]:ends[i]]`. Text t has `counts[t]` words, starting at index `first[t]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, offsets = to_padded_bytes(texts)
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        boundaries = np.flatnonzero(np.diff(is_word_byte.take(data))) + 1
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix(self._load(self.starts, lengths)) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = expand_runs((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        byte_offset = 8 * (chunk_idx + 1)
        chunk_hashes = mix(
            self._load(
                self.starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset
            )
        )
        np.add.at(
            hashes,
            word_idx,
            mix(extend_hashes(byte_offset.astype(np.uint64), chunk_hashes)),
        )
        return mix(hashes)

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Return a 64-bit hash of the first `prefix_length` bytes (at most 8) of each word."""
        return mix(
            extend_hashes(
                self._load(
                    self.starts, np.minimum(self.ends - self.starts, prefix_length)
                ),
                prefix_length,
            )
        )

    def grams(
        self, n: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams in order, and the n-gram count per text.

        With `keep_short`, a non-empty text of fewer than `n` words yields one hash of all its words.
        """
        counts = np.maximum(self.counts - n + 1, (self.counts > 0) & keep_short)
        # Zero-pad between texts so a short text's hash does not include words from the next one.
        padded = np.zeros(len(self.starts) + n * (len(counts) + 1), np.uint64)
        text_idx, position = expand_runs(self.counts)
        text_offsets = self.first[:-1] + n * np.arange(len(counts))
        padded[text_offsets[text_idx] + position] = self.hashes()
        hashes = padded[:-n]
        for shift in range(1, n):
            hashes = extend_hashes(hashes, padded[shift : shift - n])
        text_idx, position = expand_runs(counts)
        return mix(hashes[text_offsets[text_idx] + position]), counts

    def passages(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the text of each word range from `start` (inclusive) to `end` (exclusive)."""
        data = self.data.tobytes()
        return [
            data[a:b]
            for a, b in zip(self.starts[start].tolist(), self.ends[end - 1].tolist())
        ]

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
