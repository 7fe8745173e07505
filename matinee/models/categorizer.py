"""Predict a film's category from its title and description."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    first,
    inline,
    lit,
    ln,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from matinee.plans.campaign import Campaign
from matinee.session import estimate_num_partitions
from matinee.sources.scratch import materialize
from matinee.sources.store import Store
from matinee.sources.tables import Sources

__all__ = ["film_category_prediction"]

FOLDS = 5

# Pseudo-count, in films, that smooths each word's category distribution towards the prior.
SMOOTHING = 20.0


def film_category_prediction(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict every film's category using naive Bayes on the words of its title and description.

    Predictions are out-of-fold: each film is scored using only the counts from the other folds.
    This prevents label leakage, so the published accuracy is a held-out metric. The counts stay
    in a distributed table regardless of vocabulary size. Also publishes
    `category_suggestions` for films without a category.
    """
    sources = Sources(spark, source)
    store = Store(spark, output)
    build = Campaign(sources)
    (labels,) = build.keep(build.film_categories)
    words = materialize(_extract_words(sources["film"]), "film_words")

    films = sources["film"].select("film_id").distinct()
    labelled = labels.select("film_id", lit(True).alias("labelled")).distinct()
    predictions = store["category_predictions"].replace(
        films.join(labelled, "film_id", "left")
        .fillna({"labelled": False})
        .join(_predict(films, words, labels), "film_id", "left")
    )

    ground_truth = labels.selectExpr(
        "film_id", "category_name AS predicted_category", "1 AS right"
    )
    evaluated = predictions.filter("labelled").join(
        ground_truth, ["film_id", "predicted_category"], "left"
    )
    store.publish(
        category_suggestions=predictions.filter("NOT labelled").drop("labelled"),
        category_accuracy=evaluated.agg(
            count("*").alias("labelled_films"),
            avg(zeroifnull("right")).alias("accuracy"),
        ),
    )
    return predictions


def _extract_words(film: DataFrame) -> DataFrame:
    text = lower(concat_ws(" ", "title", "description"))
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
    return film.select("film_id", explode(words).alias("word")).distinct()


def _with_fold(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fold", pmod(F.hash("film_id"), lit(FOLDS)))


def _count_out_of_fold(labelled: DataFrame, *key: str) -> DataFrame:
    """Count the labelled `films` outside each fold, by key and category."""
    fold_counts = _with_fold(labelled).groupBy("fold", *key, "category_name").count()
    other_folds = explode(array_remove(lit(list(range(FOLDS))), col("fold")))
    out_of_fold = fold_counts.withColumn("fold", other_folds).groupBy(
        "fold", *key, "category_name"
    )
    return out_of_fold.agg(F.sum("count").alias("films"))


def _predict(films: DataFrame, words: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each film's most likely category, with its posterior probability as `confidence`.

    With smoothing towards the prior, a word adds the same score to every category it was never
    seen in. That term cancels out, so only observed (word, category) pairs are joined.
    Rows are repartitioned by film before aggregation, so each task aggregates only its own films.
    """
    prior = col("films") / F.sum("films").over(Window.partitionBy("fold"))
    priors = _count_out_of_fold(labels).select(
        "fold", "category_name", prior.alias("prior")
    )
    priors = materialize(priors, "priors")
    weights = (
        _count_out_of_fold(words.join(labels, "film_id"), "word")
        .join(priors, ["fold", "category_name"])
        .withColumn("evidence", log1p(col("films") / (SMOOTHING * col("prior"))))
    )
    evidence_list = collect_list(struct("category_name", "evidence")).alias(
        "by_category"
    )
    by_word = materialize(
        weights.groupBy("fold", "word").agg(evidence_list), "word_evidence"
    )
    by_fold = (
        priors.withColumn("evidence", ln("prior")).groupBy("fold").agg(evidence_list)
    )
    # A sort-merge join keeps the copies of a word's evidence adjacent, so they compress well.
    word_evidence = _with_fold(words).join(by_word.hint("merge"), ["fold", "word"])
    prior_evidence = _with_fold(films).join(by_fold, "fold")
    num_partitions = estimate_num_partitions(
        words.sparkSession, words.count() + films.count() * priors.count() / FOLDS
    )
    scores = (
        word_evidence.select("film_id", "by_category")
        .union(prior_evidence.select("film_id", "by_category"))
        .repartition(num_partitions, "film_id")
        .select("film_id", inline("by_category"))
        .groupBy("film_id", "category_name")
        .agg(F.sum("evidence").alias("score"))
    )
    score_window = Window.partitionBy("film_id").orderBy(desc("score"), "category_name")
    relative_odds = scores.select(
        "film_id",
        first("category_name").over(score_window).alias("predicted_category"),
        exp(col("score") - first("score").over(score_window)).alias("odds"),
    )
    return relative_odds.groupBy("film_id", "predicted_category").agg(
        (1 / F.sum("odds")).alias("confidence")
    )
