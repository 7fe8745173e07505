"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

A set's hashes are partitioned into buckets. Each bucket's minimum hash is encoded in a 16-bit
register as its leading-zero count, as in HyperLogLog, and the ten bits after the first set bit. An
empty bucket is 0, and a smaller hash gives a larger register value.
"""

import numpy as np

from matinee.llm.words import extend_hashes, mix

BUCKET_BITS = 8
NUM_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
# Maximum probability that a pair exactly at the threshold shares no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Pairs estimated up to this many standard errors below the threshold are still verified.
TOLERANCE = 6

_VALUE_BITS = 53


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set, given the sets' concatenated 64-bit hashes and sizes."""
    fraction, exponent = np.frexp((hashes >> 64 - _VALUE_BITS | 1).astype(float))
    leading_zeros = _VALUE_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    values = (
        leading_zeros + 1 << MANTISSA_BITS | 2**MANTISSA_BITS - 1 - mantissa
    ).astype(np.uint16)
    registers = np.zeros(len(sizes) * NUM_BUCKETS, np.uint16)
    flat_indices = np.repeat(np.arange(len(sizes)) * NUM_BUCKETS, sizes) + (
        hashes & NUM_BUCKETS - 1
    ).astype(np.int64)
    np.maximum.at(registers, flat_indices, values)
    return registers.reshape(-1, NUM_BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width that meets `MAX_FALSE_NEGATIVE_RATE` at the threshold, or 1 if none does."""
    widths = range(1, NUM_BUCKETS // 8 + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (NUM_BUCKETS // w) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a signed 64-bit key for each LSH band of `width` registers in each sketch."""
    num_bands = NUM_BUCKETS // width
    bands = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), num_bands, width
    )
    keys = mix(np.arange(1, num_bands + 1, dtype=np.uint64))
    for column in range(width):
        keys = mix(extend_hashes(keys, bands[..., column]))
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
):
    """Estimate Jaccard similarity for pairs of non-empty sets, correcting for expected register collisions."""
    num_equal = np.count_nonzero((left == right) & (left != 0), axis=1)
    num_filled = np.count_nonzero(left | right, axis=1)
    return (
        np.maximum(num_equal - expected_collisions(left_sizes, right_sizes), 0)
        / num_filled
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. For each leading-zero count,
    the collision probability is the joint density times the width of one mantissa step.
    """
    totals, inverse = np.unique(left_sizes + right_sizes, return_inverse=True)
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    survival = np.exp(-np.outer(totals / NUM_BUCKETS, lower_bounds))
    overlap = (survival - survival**2) @ lower_bounds / totals / 2**MANTISSA_BITS
    return overlap[inverse] * left_sizes * right_sizes


def jaccard_estimate_cutoff(threshold: float, sizes: np.ndarray) -> np.ndarray:
    """Return the estimate below which sets of at least these sizes are almost certainly under the threshold."""
    expected_filled = NUM_BUCKETS * -np.expm1(-sizes / NUM_BUCKETS)
    # Registers sample the union without replacement, which reduces the variance for small sets.
    variance = threshold * (1 - threshold) * (1 / expected_filled - threshold / sizes)
    return threshold - TOLERANCE * np.sqrt(variance)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own pseudorandom probe sequence.

    Otherwise all short texts would collide on their empty bands (Shrivastava, "Optimal densification
    for fast and accurate minwise hashing").
    """
    dense = registers.copy()
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in _DENSIFY_PROBE_ORDER:
        if not len(row):
            break
        fill_values = dense[row, bucket] = registers[row, probe_buckets[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    return dense


_DENSIFY_PROBE_ORDER = (
    mix(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(0)
    .astype(np.uint8)
)
