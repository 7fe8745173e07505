"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from matinee.llm import convnet
from matinee.operators.batches import derive_columns
from matinee.operators.ranking import top_n_per_group
from matinee.sources.scratch import (
    materialize_with_cleanup,
    new_scratch_path,
    scratch_scope,
    write_and_read,
)

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100
# Minimum number of labelled texts per class for a language to get its own threshold.
MIN_CLASS_TEXTS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a materialized table with the `threshold` of each calibrated `lang`."""

    net: convnet.ConvNet
    thresholds: DataFrame


def train(
    labelled_docs: DataFrame, *, sample_bytes: Sequence[int] = (12 * 2**20, 6 * 2**20)
) -> ToxicityModel:
    """Train a model on rows with `text`, `lang` and `toxic`, ignoring those not labelled 0 or 1.

    The network is fitted on a hash-based sample of distinct, untruncated texts. `sample_bytes` caps
    the sample size of the clean and the toxic class. The thresholds are calibrated on all rows.
    """
    labelled_docs = labelled_docs.filter(col("toxic").isin(0, 1)).select(
        coalesce("text", lit("")).alias("text"), "lang", col("toxic").cast("int")
    )
    spark = labelled_docs.sparkSession
    thresholds_path = new_scratch_path(spark, "thresholds")
    with scratch_scope(spark):
        materialized_docs = materialize_with_cleanup(
            spark, "labelled", lambda: labelled_docs
        )
        sample = _sample_per_class(materialized_docs, sample_bytes)
        net = convnet.fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
        return ToxicityModel(
            net,
            write_and_read(
                calibrate_thresholds(score(materialized_docs, net)), thresholds_path
            ),
        )


def score(docs: DataFrame, net: convnet.ConvNet) -> DataFrame:
    """Replace `text` with its `score` from 0 to 1, without a shuffle. Null text is treated as empty."""
    return derive_columns(
        docs, ["text"], lambda texts: [net.score(texts)], "score double"
    )


def flag_toxic_docs(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each row's `score`, its language's `threshold`, and a `rejected` flag (score >= threshold).

    Null or uncalibrated languages use the default threshold. The three columns replace any of the
    same names; all others pass through, and duplicate rows are preserved.
    """
    net = model.net
    docs = docs.drop("threshold", "rejected")
    scored_docs = derive_columns(
        docs,
        ["text"],
        lambda texts: [texts, net.score(texts)],
        "text string, score double",
    )
    with_thresholds = scored_docs.join(model.thresholds, "lang", "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))


def calibrate_thresholds(scored_docs: DataFrame) -> DataFrame:
    """Return the `threshold` with the best F1 score per `lang`; ties go to the one nearest the default.

    Only a histogram of the scores is shuffled, so the data can be arbitrarily skewed by language.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = (
        scored_docs.filter("lang IS NOT NULL")
        .groupBy("lang", "toxic", score_bin.alias("step"))
        .count()
    )
    threshold_stats = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", (col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            expr("sum(count * toxic) AS toxic_texts"),
            expr("sum(count * (1 - toxic)) AS clean_texts"),
            expr("sum(count * int(step >= cut)) AS rejected"),
            expr("sum(count * int(step >= cut) * toxic) AS caught"),
        )
        .filter(least("toxic_texts", "clean_texts") >= MIN_CLASS_TEXTS)
    )
    f1_score = expr("2 * caught / (rejected + toxic_texts)")
    order_by = [
        f1_score.desc(),
        F.abs(col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    ]
    return top_n_per_group(threshold_stats, ["lang"], order_by, 1, "rank").select(
        "lang", "threshold"
    )


def _sample_per_class(
    labelled_docs: DataFrame, sample_bytes: Sequence[int]
) -> pa.Table:
    """Sample distinct texts from each class in hash order, up to the class's byte budget."""
    byte_budget = lit(list(sample_bytes))[col("toxic")]
    # The constant accounts for per-row overhead, which also caps the number of short texts.
    sized_docs = labelled_docs.select(
        "text", "toxic", (octet_length("text") + 64).alias("size")
    )
    sized_docs = sized_docs.filter(col("size") <= byte_budget)
    distinct_docs = sized_docs.select("toxic", "size", xxhash64("text")).distinct()
    bytes_per_class = dict(distinct_docs.groupBy("toxic").sum("size").collect())
    # Downsample by hash first so the running sum only processes about twice the budget.
    sample_fraction = (
        2
        * byte_budget
        / lit([float(bytes_per_class.get(label, 1)) for label in (0, 1)])[col("toxic")]
    )
    normalized_hash = pmod(xxhash64("text"), lit(2**52)) / 2**52
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy(normalized_hash)
    )
    sample = (
        sized_docs.filter(normalized_hash < sample_fraction)
        .distinct()
        .withColumn("used", cumulative_bytes)
        .filter(col("used") <= byte_budget)
    )
    return sample.toArrow().sort_by([("toxic", "ascending"), ("used", "ascending")])
