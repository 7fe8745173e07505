"""A positional inverted index over documents, with phrase and proximity search.

The index is a Parquet table with one numeric (term, document, position) posting per word. Each input
partition becomes a segment sorted by term, so building it needs no shuffle and a very common term
is spread over all segments. A search reads the posting lists of each phrase's rarest terms, shifts
each position by the term's offset in the phrase, and intersects the lists. The few remaining
candidates are verified against the document's words, so hash collisions never affect the result.
Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from matinee.llm import corpus
from matinee.sources.scratch import materialize, new_scratch_path, write_and_read

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Number of rarest terms per phrase whose posting lists are intersected.
PROBED_TERMS = 3

# The characters that WORD_PATTERN excludes, except for the space.
_SEPARATOR_PATTERN = r"[\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F]"


def words(text: Column | str) -> Column:
    """Tokenize text into runs of digits, letters and non-ASCII characters, lowercasing A-Z.

    Null text yields an empty array.
    """
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index over `docs`.

    `postings` holds a `term` hash, a `doc` hash and a zero-based `position` for each word. A sentinel
    posting with a null term marks the end of each document and holds its `row_key`.
    """

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index `doc_id` and `text` into a new directory, in scratch space by default."""
        keyed_docs = docs.select(corpus.row_key().alias("row_key"), "text").withColumn(
            "doc", xxhash64("row_key")
        )
        # Splitting on a single character is twice as fast as matching each word.
        normalized_text = regexp_replace(
            _fold_case(coalesce("text", lit(""))), _SEPARATOR_PATTERN, " "
        )
        words_with_sentinel = concat(
            array_remove(split(normalized_text, " "), ""),
            array(lit(None).cast("string")),
        )
        postings = keyed_docs.select(
            "row_key", "doc", posexplode(words_with_sentinel).alias("position", "word")
        ).select(
            when(isnotnull("word"), F.hash("word")).alias("term"),
            "doc",
            "position",
            when(isnull("word"), col("row_key")).alias("row_key"),
        )
        segments = postings.sortWithinPartitions("term")
        return cls(
            docs,
            write_and_read(
                segments, path or new_scratch_path(docs.sparkSession, "postings")
            ),
        )

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Load an index previously built from the same documents."""
        return cls(docs, docs.sparkSession.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return the `doc`, `row_key` and `n_words` of each distinct document."""
        sentinels = self.postings.filter("term IS NULL")
        return sentinels.selectExpr(
            "doc", "row_key", "bigint(position) AS n_words"
        ).distinct()

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find each `phrase` (an array of words), returning row_key, phrase, start and exact.

        `start` is derived from the phrase's rarest word. In a proximity match every other word is
        within `slop` of its expected position; in an `exact` match all are at that position. An
        empty or null phrase matches nothing, and duplicate phrases or documents are reported once.
        """
        phrases = phrases.select("phrase").filter(size("phrase") > 0).distinct()
        phrases = materialize(
            phrases.withColumn("phrase_no", monotonically_increasing_id()), "phrases"
        )
        starts = self._intersect(self._probes(phrases), slop)
        candidates = (
            starts.join(phrases, "phrase_no")
            .groupBy("doc")
            .agg(collect_set(struct("phrase", "start")).alias("candidates"))
        )
        candidates = materialize(candidates.join(self.lengths(), "doc"), "candidates")
        candidates = corpus.join_texts(candidates, self.docs).select(
            "row_key", words("text").alias("words"), "candidates"
        )
        slice_start = f"greatest(start + i - {slop}, 0) + 1"
        slice_length = f"greatest(least(start + i, {slop}) + {slop} + 1, 0)"
        within_slop = f"transform(phrase, (word, i) -> array_contains(slice(words, {slice_start}, {slice_length}), word))"
        checked = candidates.selectExpr(
            "row_key", "words", "inline(candidates)"
        ).selectExpr(
            "row_key",
            "phrase",
            "start",
            "start >= 0 AND slice(words, start + 1, size(phrase)) = phrase AS exact",
            f"forall({within_slop}, found -> found) AS near",
        )
        return checked.filter("exact OR near").drop("near")

    def _lists(self, terms: DataFrame) -> DataFrame:
        """Return the posting list of each `term` in a materialized DataFrame."""
        query_terms = corpus.broadcast_if_small(terms.select("term"))
        return self.postings.drop("row_key").join(query_terms, "term", "left_semi")

    def _probes(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's `rarest` terms with their offsets, by ascending frequency."""
        terms = phrases.select(
            "phrase_no", posexplode("phrase").alias("offset", "word")
        )
        terms = terms.select(
            "phrase_no", "offset", F.hash(_fold_case("word")).alias("term")
        )
        term_counts = terms.join(
            self._lists(terms).groupBy("term").count(), "term", "left"
        )
        by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
        probes = term_counts.groupBy("phrase_no").agg(
            F.slice(by_frequency, 1, PROBED_TERMS).alias("rarest")
        )
        return materialize(probes, "probes")

    def _intersect(self, probes: DataFrame, slop: int) -> DataFrame:
        """Return each doc, phrase_no and start where all probed terms match within `slop`."""
        posting_lists = materialize(
            self._lists(probes.select(explode("rarest.term").alias("term"))), "lists"
        )
        lead_terms = corpus.broadcast_if_small(
            probes.withColumn("term", expr("rarest[0].term"))
        )
        starts = posting_lists.join(lead_terms, "term").selectExpr(
            "doc",
            "phrase_no",
            "rarest.term AS terms",
            "rarest.offset AS offsets",
            "position - offsets[0] AS start",
        )
        for term_rank in range(1, PROBED_TERMS):
            # Phrases shorter than PROBED_TERMS probe their last term again.
            probe_idx = f"least({term_rank}, size(terms) - 1)"
            position = f"start + offsets[{probe_idx}]"
            expected_postings = starts.selectExpr(
                "*",
                f"terms[{probe_idx}] AS term",
                f"explode(sequence({position} - {slop}, {position} + {slop})) AS position",
            )
            starts = expected_postings.join(
                posting_lists, ["doc", "term", "position"], "left_semi"
            ).drop("term", "position")
        return starts.select("doc", "phrase_no", "start")


def _fold_case(text: Column | str) -> Column:
    """Lowercase text, normalizing the Greek final sigma so the result is context-independent."""
    return replace(lower(text), lit("ς"), lit("σ"))
