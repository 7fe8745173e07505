"""Test language identification on synthetic languages, including two pairs that share most of their syllables."""

import random

import pytest

from matinee.llm import language
from tests.compare import rows
from tests.llm.texts import generate_text, add_conflicting_columns

SYLLABLES = {
    "da": "ke ns te ve ør ld gt øj",
    "no": "ke ns te ve ør ld kk øy",
    "es": "ra do ci en to la ñe ll",
    "pt": "ra do ci en to la ão nh",
    "el": "πα λο με τη κο σι",
}
SCHEMA = "lang string, text string"


def generate_examples(rng: random.Random, n_per_lang: int) -> list[tuple]:
    return [
        (lang, generate_text(rng, rng.randint(8, 60), syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(n_per_lang)
    ]


@pytest.fixture(scope="module")
def model(table) -> language.LanguageModel:
    invalid_examples = [(None, "ke ns te"), ("xx", None), ("xx", "123")]
    return language.train(
        add_conflicting_columns(
            table(generate_examples(random.Random(1), 150) + invalid_examples, SCHEMA)
        ),
        texts_per_side=80,
    )


def test_trains_pairwise_classifiers_only_between_and_within_families(model):
    assert (
        model.families.names == ["el", "germanic", "romance"]
        and len(model.families.weights) == 3
    )
    actual = {
        family: (classifier.names, len(classifier.weights))
        for family, classifier in model.languages.items()
    }
    assert actual == {
        "el": (["el"], 0),
        "germanic": (["da", "no"], 1),
        "romance": (["es", "pt"], 1),
    }


def test_distinguishes_similar_languages_in_unseen_texts(table, model, rng):
    predictions = rows(
        language.detect_language(table(generate_examples(rng, 60), SCHEMA), model)
    )
    assert sum(lang == predicted for lang, predicted, *_ in predictions) >= 0.97 * len(
        predictions
    )
    assert all(0 < score <= 1 for _, _, score, _ in predictions)


def test_long_text_is_not_truncated(table, model, rng):
    text = (
        generate_text(rng, 20_000, SYLLABLES["da"])
        + " "
        + generate_text(rng, 200_000, SYLLABLES["pt"])
    )
    assert language.detect_language(table([(1, text)]), model).first().lang_pred == "pt"


def test_texts_without_letters_are_undetermined(table, model):
    docs_df = table([(None, None), (1, ""), (1, ""), (2, "12 ?! 🎬"), (3, "λ")])
    predictions_df = language.detect_language(
        add_conflicting_columns(docs_df, "score", "LANG_PRED"), model
    )
    assert predictions_df.columns == [
        "doc_id",
        "doc",
        "row_key",
        "a.b c",
        "lang_pred",
        "score",
        "family",
    ]
    *no_letter_rows, letter_row = rows(
        predictions_df.select("doc_id", "lang_pred", "score")
    )
    assert (
        no_letter_rows
        == [(None, "und", 0), (1, "und", 0), (1, "und", 0), (2, "und", 0)]
        and letter_row[1] in SYLLABLES
    )


@pytest.mark.parametrize(
    "known, expected", [([], ("und", 0)), ([("fr", "oui")] * 3, ("fr", 1))]
)
def test_empty_or_single_language_training_set(table, known, expected):
    model = language.train(table(known, SCHEMA))
    assert rows(
        language.detect_language(table([(1, "text")]), model).select(
            "lang_pred", "score"
        )
    ) == [expected]
    assert language.detect_language(table([]), model).isEmpty()
