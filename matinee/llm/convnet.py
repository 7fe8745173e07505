"""A small convolutional text classifier in numpy (based on Kim, "CNNs for sentence classification").

A word's embedding is the sum of the embedding rows for its word and stem hashes, so an unseen
inflection stays close to related words. Filters of several widths are convolved over the whole
text, followed by global max pooling and a logistic output layer.

With max pooling, a single hash collision could determine a prediction, and the risk grows with text
length. Each embedding row therefore stores the one hash assigned to it, and all other hashes map to
the zero vector. Rows are initialized from their hash's association with the positive class, which
lets the network train on a few dozen examples that it would otherwise overfit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.words import Words
from matinee.operators.batches import sizes_to_offsets, run_start_mask

NUM_BUCKETS = 2**16
STEM_BYTES = (4, 5)
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

TRAINING_STEPS = 300
BATCH_SIZE = 32
LEARNING_RATE = 0.03
# Minimum number of training texts a hash must appear in to get an embedding row.
MIN_DOC_FREQUENCY = 3
# Z-score for the Wilson lower bound on a hash's positive rate.
WILSON_Z = 4.0
# Number of shingle hashes in the bottom-k sketch used to detect near-duplicates.
SKETCH_SIZE = 16

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# One column per filter, marking which embedding values in a word window fall within its kernel width.
_KERNEL_MASK = np.repeat(np.arange(_MAX_KERNEL_WIDTH), EMBEDDING_DIM)[
    :, None
] < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)


@dataclass(frozen=True)
class ConvNet:
    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text, treating null as empty."""
        _, feature_maps, offsets = self._convolve(self._rows(texts))
        return self._decide(np.maximum.reduceat(feature_maps, offsets[:-1], axis=1).T)[
            1
        ]

    def _rows(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as embedding row indices per word; unknown hashes map to row 0."""
        hashes, counts = _hash_words(texts)
        rows = _hash_to_bucket(hashes)
        return np.split(
            np.where(self.owners[rows] == hashes, rows, 0), np.cumsum(counts)[:-1]
        )

    def _convolve(
        self, texts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded row indices, each filter's feature map, and the text offsets."""
        padding = np.zeros((_MAX_KERNEL_WIDTH, 1 + len(STEM_BYTES)), np.uint16)
        rows = np.concatenate(
            [*(part for text in texts for part in (text, padding)), padding]
        )
        embedded = sum(self.embeddings.take(column, axis=0) for column in rows.T)
        windows = np.hstack(
            [
                embedded[shift : shift - _MAX_KERNEL_WIDTH]
                for shift in range(_MAX_KERNEL_WIDTH)
            ]
        )
        return (
            rows,
            self.filters.T @ windows.T,
            sizes_to_offsets([len(text) + _MAX_KERNEL_WIDTH for text in texts]),
        )

    def _decide(self, max_responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_responses + self.filter_bias, 0)
        logits = (pooled * self.output).sum(1, dtype=float) + self.output_bias
        return pooled, 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def _gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Backpropagate the log loss. Gradients flow only through the windows selected by max pooling."""
        rows, feature_maps, offsets = self._convolve(texts)
        max_indices = np.array(
            [a + feature_maps[:, a:b].argmax(1) for a, b in zip(offsets, offsets[1:])]
        )
        pooled, probs = self._decide(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )
        grad_logits = (probs - labels) / len(labels)
        grad_responses = np.outer(grad_logits, self.output) * (pooled > 0)
        window_rows = rows[max_indices[..., None] + np.arange(_MAX_KERNEL_WIDTH)]
        windows = self.embeddings[window_rows].sum(3).reshape(*max_indices.shape, -1)
        grad_windows = (grad_responses[..., None] * self.filters.T).reshape(
            *max_indices.shape, _MAX_KERNEL_WIDTH, 1, EMBEDDING_DIM
        )
        grad_embeddings = np.zeros_like(self.embeddings)
        np.add.at(grad_embeddings, window_rows, grad_windows)
        grad_embeddings[0] = 0
        return {
            "embeddings": grad_embeddings,
            "filters": np.einsum("tfs,tf->sf", windows, grad_responses) * _KERNEL_MASK,
            "filter_bias": grad_responses.sum(0),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def fit(texts: pa.Array, labels: np.ndarray, *, seed: int = 0) -> ConvNet:
    """Train on texts labelled 0 or 1, for a fixed number of Adagrad steps."""
    rng = np.random.default_rng(seed)
    net = _initialize_network(texts, labels, rng)
    encoded = [rows for _, chunk in _iter_chunks(texts) for rows in net._rows(chunk)]
    squared_grad_sums: dict[str, np.ndarray] = {}
    for _ in range(TRAINING_STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        for name, gradient in net._gradients(
            [encoded[i] for i in batch_indices], labels[batch_indices]
        ).items():
            squared_grad_sums[name] = squared_grad_sums.get(name, 1e-6) + gradient**2
            getattr(net, name)[:] -= (
                LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[name])
            )
    return net


def _initialize_network(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialize each filter to activate above a Wilson score threshold, with small random weights elsewhere."""
    hashes, scores = _compute_wilson_scores(texts, labels)
    owners = np.zeros(NUM_BUCKETS, np.uint64)
    embeddings = rng.normal(0, 0.01, (NUM_BUCKETS, EMBEDDING_DIM)).astype(np.float32)
    score_order = np.argsort(-scores, kind="stable")
    rows, first_indices = np.unique(
        _hash_to_bucket(hashes[score_order]), return_index=True
    )
    owners[rows], embeddings[rows, 0] = (
        hashes[score_order[first_indices]],
        scores[score_order[first_indices]],
    )
    embeddings[0] = 0

    num_filters = _KERNEL_MASK.shape[1]
    filters = (rng.normal(0, 0.05, _KERNEL_MASK.shape) * _KERNEL_MASK).astype(
        np.float32
    )
    filters[0] = 1
    thresholds = np.tile(np.linspace(0.1, 0.8, FILTERS_PER_WIDTH), len(KERNEL_WIDTHS))
    return ConvNet(
        owners, embeddings, filters, -thresholds, np.ones(num_filters), np.array([-4.0])
    )


def _compute_wilson_scores(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that meet `MIN_DOC_FREQUENCY` and the Wilson lower bounds on their positive rates."""
    keep_mask = _near_dedup_mask(texts)
    texts = texts.filter(keep_mask)
    labels = labels[keep_mask]
    partial_counts = [(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))]
    for start, chunk in _iter_chunks(texts):
        hashes, counts = _hash_words(chunk)
        text_ids = np.repeat(start + np.arange(len(chunk)), counts * hashes.shape[1])
        order = np.argsort(hashes, axis=None, kind="stable")
        hashes = hashes.ravel()[order]
        text_ids = text_ids[order]
        is_first = run_start_mask(hashes, text_ids)
        partial_counts.append(
            _sum_by_hash(
                hashes[is_first], np.ones(is_first.sum()), labels[text_ids[is_first]]
            )
        )
    hashes, doc_freq, positives = _sum_by_hash(
        *map(np.concatenate, zip(*partial_counts))
    )
    margin = WILSON_Z * np.sqrt(
        positives * (doc_freq - positives) / doc_freq + WILSON_Z**2 / 4
    )
    lower_bound = (positives + WILSON_Z**2 / 2 - margin) / (doc_freq + WILSON_Z**2)
    return (
        hashes[doc_freq >= MIN_DOC_FREQUENCY],
        lower_bound[doc_freq >= MIN_DOC_FREQUENCY],
    )


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask excluding near-duplicates of earlier texts, which would overcount their benign words."""
    seen_hashes, keep_mask = set(), []
    for _, chunk in _iter_chunks(texts):
        shingles, counts = Words(chunk).grams(_MAX_KERNEL_WIDTH, keep_short=True)
        for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
            sketch = set(np.sort(text_shingles)[:SKETCH_SIZE].tolist())
            keep_mask.append(2 * len(sketch & seen_hashes) <= len(sketch))
            seen_hashes |= sketch
    return np.array(keep_mask, bool)


def _sum_by_hash(
    hashes: np.ndarray, *value_arrays: np.ndarray
) -> tuple[np.ndarray, ...]:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return unique_hashes, *(np.bincount(inverse, values) for values in value_arrays)


def _iter_chunks(texts: pa.Array, size: int = 512) -> Iterator[tuple[int, pa.Array]]:
    return (
        (start, texts[start : start + size]) for start in range(0, len(texts), size)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.utf8_lower(texts), _SEPARATORS)
    return (
        np.stack([words.hashes(), *map(words.stem_hashes, STEM_BYTES)], axis=1),
        words.counts,
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return np.maximum((hashes & NUM_BUCKETS - 1).astype(np.uint16), 1)
