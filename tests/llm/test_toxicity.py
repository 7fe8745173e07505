"""Test the toxicity classifier on synthetic text, where words with the stem "grolb" represent toxic terms."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import toxicity
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

LABELLED_SCHEMA = "text string, lang string, toxic int"


def generate_toxic_text(rng: random.Random, n_prefix_words: int = 20) -> str:
    return f"{generate_text(rng, n_prefix_words)} Grolb{generate_text(rng, 1)}! {generate_text(rng, 5)}"


@pytest.fixture(scope="module")
def model(table) -> toxicity.ToxicityModel:
    rng = random.Random(2)
    examples = [(generate_toxic_text(rng), "aa", 1) for _ in range(80)] + [
        (generate_text(rng, 30), "aa", 0) for _ in range(400)
    ]
    return toxicity.train(
        table([*examples, (None, None, 0), ("grolb", "aa", None)], LABELLED_SCHEMA)
    )


def test_detects_unseen_toxic_terms_at_any_position(table, model, rng):
    texts = [
        (generate_toxic_text(rng, n_words), "aa", 1) for n_words in (0, 5, 50, 200_000)
    ]
    texts += [(generate_text(rng, n_words), "aa", 0) for n_words in (1, 5, 50, 200_000)]
    predictions = rows(
        toxicity.flag_toxic_docs(table(texts, LABELLED_SCHEMA), model).select(
            "toxic", "rejected"
        )
    )
    assert predictions == [(0, False)] * 4 + [(1, True)] * 4


def test_edge_case_texts_are_scored_and_not_rejected(table, model):
    docs_df = add_conflicting_columns(
        table([(text, None, 0) for text in EDGE_CASE_TEXTS * 2], LABELLED_SCHEMA),
        "score",
        "threshold",
    )
    predictions = rows(
        toxicity.flag_toxic_docs(docs_df, model).select(
            "score", "threshold", "rejected", "doc"
        )
    )
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= score < 0.3 and rest == [0.3, False, "clash"]
        for score, *rest in predictions
    )


def test_model_trained_on_empty_data_rejects_nothing(table, rng):
    model = toxicity.train(table([], LABELLED_SCHEMA))
    assert rows(
        toxicity.flag_toxic_docs(
            table([(generate_toxic_text(rng), "aa", 1)], LABELLED_SCHEMA), model
        ).select("rejected")
    ) == [(False,)]
    assert toxicity.flag_toxic_docs(table([], LABELLED_SCHEMA), model).isEmpty()


def test_calibrates_threshold_per_language(table):
    scores_by_lang = {
        "high": (0.605, 0.9),
        "low": (0.02, 0.105),
        "plain": (0.1, 0.9),
        None: (0.7, 0.9),
    }
    scored = [
        (lang, label, score)
        for lang, class_scores in scores_by_lang.items()
        for label, score in enumerate(class_scores)
    ] * 25
    scored += [("rare", 0, 0.7), ("rare", 1, 0.9)]
    thresholds_df = toxicity.calibrate_thresholds(
        table(scored, "lang string, toxic int, score double")
    )
    assert rows(thresholds_df) == [("high", 0.61), ("low", 0.1), ("plain", 0.3)]


def test_sample_is_bounded_and_independent_of_partitioning(table, rng):
    labelled_df = table(
        [(generate_text(rng, 40), "aa", n % 2) for n in range(300)]
        + [("copy", "aa", 1)] * 300,
        LABELLED_SCHEMA,
    )
    sample = toxicity._sample_per_class(labelled_df, (6000, 3000))
    assert 5000 < sum(len(text) for text in sample["text"].to_pylist()) <= 9000
    assert sample == toxicity._sample_per_class(
        labelled_df.repartition(7), (6000, 3000)
    )


@pytest.mark.parametrize(
    "name", ["embeddings", "filters", "filter_bias", "output", "output_bias"]
)
def test_backpropagation_matches_finite_differences(model, rng, name):
    texts = pa.array(
        [generate_toxic_text(rng), generate_text(rng, 9), generate_toxic_text(rng)]
    )
    labels = np.array([0, 1, 1])
    # Scale down the output weights: the trained network saturates, so rounding error would dominate the loss.
    net = replace(model.net, output=model.net.output / 8)
    gradient = net._gradients(net._rows(texts), labels)[name]
    step = 1e-3 * gradient / np.linalg.norm(gradient)

    def compute_loss(delta: np.ndarray) -> float:
        scores = replace(net, **{name: getattr(net, name) + delta}).score(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    assert (compute_loss(step) - compute_loss(-step)) / 2 == pytest.approx(
        (gradient * step).sum(), rel=0.03
    )
