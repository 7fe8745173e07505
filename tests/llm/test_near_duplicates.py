"""Test near-duplicate detection against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from matinee.llm import hyperminhash
from tests.compare import rows
from tests.llm.texts import lower_ascii, split_words

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def brute_force_duplicate_groups(
    texts: list[str | None], threshold: str
) -> list[tuple]:
    shingle_sets = []
    for words in map(split_words, map(lower_ascii, texts)):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(threshold) * len(left | right):
            root_id, merged_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                root_id if label == merged_id else label for label in component_ids
            ]
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_cutoff(size):
    hashes = np.random.default_rng(0).integers(2**64, size=(300, size), dtype=np.uint64)
    left_sizes = np.full(300, size)
    right_sizes = np.full(300, size * 17 // 20)
    left = hyperminhash.sketch(hashes.ravel(), left_sizes)
    right = hyperminhash.sketch(hashes[:, : right_sizes[0]].ravel(), right_sizes)
    estimates = hyperminhash.estimate_jaccard(left, right, left_sizes, right_sizes)
    assert estimates.mean() == pytest.approx(0.85, abs=0.005)
    assert (estimates >= hyperminhash.jaccard_estimate_cutoff(0.85, left_sizes)).all()
    band_width = hyperminhash.choose_band_width(0.85)
    assert (
        (
            hyperminhash.band_keys(left, band_width)
            == hyperminhash.band_keys(right, band_width)
        )
        .any(1)
        .all()
    )


def test_random_collision_rate_matches_expected():
    sizes = np.full(400, 3000)
    registers = hyperminhash.sketch(
        np.random.default_rng(0).integers(2**64, size=sizes.sum(), dtype=np.uint64),
        sizes,
    )
    observed = (registers[:200, None] == registers[200:]).sum(2).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes)[0], rel=0.1
    )
