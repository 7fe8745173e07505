"""Detect benchmark contamination in documents using a positional index of the corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from matinee.llm import corpus
from matinee.llm.postings import PositionalIndex, words
from matinee.sources.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class OverlapConfig:
    """A document is contaminated if benchmark windows cover at least `percent` percent of its words.

    Items that match only with words shifted by up to `slop` positions are reported for review.
    """

    window: int = 13
    percent: int = 5
    slop: int = 1


def measure(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Build a temporary index of the documents, run `measure_contamination`, then drop the index."""
    return materialize_with_cleanup(
        docs.sparkSession,
        "contamination",
        lambda: measure_contamination(PositionalIndex.build(docs), benchmark, config),
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return doc_id, row_key, n_words, n_hit, items, near_items and contaminated for each document row.

    An item shorter than the window size forms a single window. `n_hit` counts the words covered by
    any exact window match, and `items` lists the sorted, distinct ids of the matching items.
    `near_items` lists additional items found only by proximity search. Null texts have no words, and
    an item with a null id counts towards `n_hit` but is not listed. Other columns are ignored.
    """
    window_size = config.window
    items = benchmark.select("item_id", words("text").alias("words"))
    items = items.withColumn(
        "first",
        expr(f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1)))"),
    )
    windows = items.select(
        "item_id", F.slice("words", "first", window_size).alias("phrase")
    )
    matches = materialize(index.search(windows, config.slop), "matches")

    hit_positions = matches.filter("exact").selectExpr(
        "row_key", "explode(sequence(start, start + size(phrase) - 1)) AS word"
    )
    hit_counts = hit_positions.groupBy("row_key").agg(
        count_distinct("word").alias("n_hit")
    )
    matched_items = (
        matches.drop("start")
        .distinct()
        .join(windows.distinct(), "phrase")
        .groupBy("row_key")
        .agg(
            expr("array_sort(collect_set(if(exact, item_id, NULL))) AS items"),
            expr("array_sort(collect_set(item_id)) AS near_items"),
        )
    )
    result = index.docs.select("doc_id", corpus.row_key().alias("row_key"))
    for summary in (index.lengths(), hit_counts, matched_items):
        result = result.join(summary, "row_key", "left")
    return result.fillna(0, ["n_words", "n_hit"]).selectExpr(
        "doc_id",
        "row_key",
        "n_words",
        "n_hit",
        "coalesce(items, array()) AS items",
        "coalesce(array_except(near_items, items), array()) AS near_items",
        f"n_hit > 0 AND 100 * n_hit >= {config.percent} * n_words AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the uncontaminated rows, preserving all columns and duplicate rows."""
    contaminated_keys = materialize(
        measure(docs, benchmark, config).filter("contaminated").select("row_key"),
        "keys",
    )
    return (
        corpus.pack_docs(docs)
        .join(corpus.broadcast_if_small(contaminated_keys), "row_key", "left_anti")
        .select("doc.*")
    )
