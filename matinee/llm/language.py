"""Hierarchical language identification: predict the family, then the language within it.

Features are the square roots of a text's relative hashed byte n-gram frequencies, which gives a unit
vector regardless of text length. Each stage is a one-vs-one classifier with a linear support vector
machine (SVM) for each pair of classes. The Spanish-vs-French SVM uses all its weights to separate
those two languages, and its output is used only for texts classified as Romance.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from matinee.llm.words import to_padded_bytes
from matinee.operators.batches import Columns, derive_columns, lists, map_groups

UNDETERMINED = "und"
# Language families by ISO 639-1 code. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}
FEATURE_BITS = 12
MAX_NGRAM_LENGTH = 4
# Augment the training data with excerpts of these word counts so the model handles short texts.
EXCERPT_WORDS = (2, 8)
# Each SVM has 16 kB of weights, so this caps the model size at 64 MB.
MAX_CLASSIFIERS = 4000
SVM_COST = 1.0
EPOCHS = 10

_NUM_FEATURES = 2**FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(2654435761)  # Knuth's multiplicative hash


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Pairwise linear SVMs. Row i of `weights` gives the log odds of the first class in pair i of `names`."""

    names: Sequence[str]
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and its probability, using pairwise coupling (Price et al.)."""
        odds = np.exp(np.clip(features @ self.weights.T, -30, 30).astype(float))
        inverse_probs = np.ones((len(features), len(self.names)))
        for svm_id, (first, second) in enumerate(
            combinations(range(len(self.names)), 2)
        ):
            inverse_probs[:, first] += 1 / odds[:, svm_id]
            inverse_probs[:, second] += odds[:, svm_id]
        probs = 1 / inverse_probs
        return np.array(self.names, object)[probs.argmax(1)], probs.max(1) / probs.sum(
            1
        )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> Columns:
        language, family = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        if len(rows) and self.languages:
            features = _extract_features(texts.take(rows))
            family[rows], score[rows] = self.families.play(features)
            for name, classifier in self.languages.items():
                in_family = family[rows] == name
                language[rows[in_family]], probs = classifier.play(features[in_family])
                score[rows[in_family]] *= probs
        return language, score, family


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with `lang_pred`, its probability `score` and its `family`, without a shuffle.

    Texts are not truncated. Null texts and texts without letters get `und` with score 0, as do all
    texts if the model has no languages. Ties are broken alphabetically. Other columns pass through
    unless their names collide with the three output columns.
    """
    return derive_columns(
        docs, ["text"], model.predict, "lang_pred string, score double, family string"
    )


def train(
    docs: DataFrame,
    *,
    texts_per_side: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the rows where `lang` is not null and `text` contains a letter.

    Each SVM is fitted in its own task, on at most `texts_per_side` distinct texts per class, sampled
    by hash. A family's quota is split evenly among its languages.
    """
    labelled_docs = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    text_counts = (
        labelled_docs.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_CLASSIFIERS)
    )
    text_counts = dict(sorted(text_counts.collect()))
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in text_counts:
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    languages_by_family = dict(sorted(languages_by_family.items()))

    # One mapping per one-vs-one classifier, from class label to the languages in that class.
    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in group}
            for group in languages_by_family.values()
        ),
    ]
    if (
        sum(len(classes) * (len(classes) - 1) // 2 for classes in class_maps)
        >= MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"{len(text_counts)} or more languages need too many machines; group them in families"
        )
    pair_groups = [list(combinations(classes.values(), 2)) for classes in class_maps]
    pairs = [pair for group in pair_groups for pair in group]
    weights = _fit_pairwise_svms(
        _sample_per_language(labelled_docs, text_counts, texts_per_side),
        pairs,
        texts_per_side,
    )
    weights = np.split(weights, np.cumsum([len(group) for group in pair_groups]))
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(list(classes), rows)
        for classes, rows in zip(class_maps, weights)
    )
    return LanguageModel(
        family_classifier, dict(zip(languages_by_family, language_classifiers))
    )


def _sample_per_language(
    labelled_docs: DataFrame, text_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per language, with a 1-based rank in `place`."""
    # Downsample by hash first so only about twice the limit is shuffled per language.
    fraction_entries = [
        lit(part)
        for language, count in text_counts.items()
        for part in (language, 2 * limit / count)
    ]
    fraction = create_map(*fraction_entries).cast("map<string, double>")[col("lang")]
    sample = labelled_docs.withColumn(
        "draw", pmod(xxhash64("text"), lit(2**52)) / 2**52
    )
    sample = sample.filter(col("draw") < fraction).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sample.select("lang", "text", rank.alias("place")).filter(
        col("place") <= limit
    )


def _fit_pairwise_svms(
    sample: DataFrame, pairs: Sequence[tuple[list[str], list[str]]], limit: int
) -> np.ndarray:
    weights = np.zeros((len(pairs), _NUM_FEATURES), np.float32)
    if not pairs:
        return weights
    assignments = [
        {
            "machine": svm_id,
            "lang": language,
            "sign": sign,
            "quota": max(limit // len(class_languages), 1),
        }
        for svm_id, pair in enumerate(pairs)
        for class_languages, sign in zip(pair, (1, -1))
        for language in class_languages
    ]
    assignments = sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    examples = derive_columns(
        sample, ["text"], _extract_training_features, "features binary"
    )
    examples = examples.join(broadcast(assignments), "lang").filter("place <= quota")
    fitted = map_groups(
        examples, ["machine"], _fit_batch, "machine bigint, weights array<float>"
    ).toArrow()
    weights[fitted["machine"].to_numpy()] = (
        pc.list_flatten(fitted["weights"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    return weights


def _extract_features(texts: pa.Array) -> np.ndarray:
    data, offsets = to_padded_bytes(pc.utf8_lower(texts))
    # Replace ASCII digits, punctuation and line breaks with spaces; they carry little language signal.
    data = np.where(
        (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80), data, ord(" ")
    )
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    ngrams, flat_indices = data.astype(np.uint32), []
    for size in range(2, MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams[:-1] << 8 | data[size - 1 :]
        indices = (
            text_ids[size - 1 :] << FEATURE_BITS
            | ngrams * _HASH_MULTIPLIER >> 32 - FEATURE_BITS
        )
        flat_indices.append(
            indices[
                (text_ids[size - 1 :] == text_ids[: len(ngrams)])
                & (ngrams & 0xFFFF != 0x2020)
            ]
        )
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES
    )
    counts = counts.astype(np.float32).reshape(-1, _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _extract_training_features(texts: pa.Array) -> Columns:
    """Extract features for each full text and for excerpts from its middle, packed as float16 bytes."""
    packed = []
    for text in texts.to_pylist():
        words = text.split()
        excerpts = [" ".join(words[len(words) // 2 :][:size]) for size in EXCERPT_WORDS]
        packed.append(
            _extract_features(pa.array([text, *excerpts])).astype(np.float16).tobytes()
        )
    return [packed]


def _fit_batch(batch: pa.RecordBatch) -> Columns:
    order = pc.sort_indices(
        batch, [(name, "ascending") for name in ("place", "lang")]
    ).to_numpy()
    svm_ids = batch["machine"].to_numpy()
    labels = batch["sign"].to_numpy()
    unique_svm_ids, weights = np.unique(svm_ids), []
    for svm_id in unique_svm_ids:
        rows = order[svm_ids[order] == svm_id]
        views = [
            np.frombuffer(batch["features"][row].as_buffer(), np.float16)
            for row in rows
        ]
        features = [
            vector for view in views for vector in view.reshape(-1, _NUM_FEATURES)
        ]
        weights.append(
            _fit_svm(features, np.repeat(labels[rows], 1 + len(EXCERPT_WORDS)))
        )
    return unique_svm_ids, lists(
        np.concatenate(weights), [_NUM_FEATURES] * len(unique_svm_ids)
    )


def _fit_svm(features: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al.), and scale to log odds.

    The scale is chosen to minimise the log loss on approximate leave-one-out margins.
    """
    sparse = [
        (indices := np.flatnonzero(vector), vector[indices].astype(np.float32))
        for vector in features
    ]
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = np.zeros(len(labels))
    margins = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(labels)):
            indices, values = sparse[i]
            margins[i] = labels[i] * (weights[indices] @ values) - duals[i]
            dual = min(max(1 - margins[i], 0), SVM_COST)
            weights[indices] += (dual - duals[i]) * labels[i] * values
            duals[i] = dual
    scales = np.linspace(0.5, 8, 16, dtype=np.float32)
    return weights * scales[np.logaddexp(0, -np.outer(scales, margins)).sum(1).argmin()]
