"""Find and remove all duplicate passages in a corpus using seed-and-extend matching.

Winnowing (Schleimer et al.) assigns each window of words an anchor: its minimum n-gram hash.
Identical windows have the same anchor at the same offset, and about 12 adjacent windows share one,
so joining documents on anchors finds every repeat with a twelfth of the rows.

An anchor that occurs more than once is a seed. It is shuffled with its context (the words that its
windows span) and extended in both directions against another occurrence, word by word. Matches at
least one window long are merged into maximal repeats. No step produces a row per pair of occurrences.

The seeds of a very frequent anchor are split into blocks for extension. Windows with no match in
their own block are matched against the other blocks by fingerprint.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from matinee.llm import corpus
from matinee.llm.words import Words, extend_hashes, mix
from matinee.operators.batches import (
    Batches,
    Columns,
    derive_columns,
    lists,
    map_batches,
    map_groups,
    sizes_to_offsets,
    run_start_mask,
    expand_runs,
)
from matinee.operators.bloom import split_by_bloom_filter
from matinee.operators.joins import join_aggregated
from matinee.sources.scratch import materialize, materialize_with_cleanup

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatConfig:
    """`window` is the minimum repeat length in words. `block_size` only limits the work per task."""

    window: int = 35
    block_size: int = 512

    def __post_init__(self):
        if self.window < 1 or self.block_size < 1:
            raise ValueError(f"{self} needs positive sizes")

    @property
    def anchor_words(self) -> int:
        return self.window // 3 + 1

    @property
    def reach(self) -> int:
        """The maximum number of words a window can have on either side of its anchor."""
        return self.window - self.anchor_words


def find_repeats(docs: DataFrame, repeat: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return the `row_key` and maximal `repeats`, as word spans, of each document with repeats.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. A span
    is a zero-based, half-open range of words [`start`, `end`). It covers the windows that also
    occur elsewhere, either in another row (including a duplicate of this one) or in the same text.
    """

    def compute_repeats() -> DataFrame:
        keyed_docs = docs.select(
            corpus.row_key().alias("row_key"),
            corpus.text_key().alias("text_key"),
            "text",
        )
        doc_anchors = derive_columns(
            keyed_docs,
            ["text"],
            lambda texts: _extract_anchors(texts, repeat),
            "n_words int, anchors array<bigint>",
        )
        doc_anchors = doc_anchors.filter(col("n_words") >= repeat.window).withColumn(
            "node", monotonically_increasing_id()
        )
        doc_anchors = materialize(doc_anchors, "anchors")
        # Deduplicate first: other texts only need one copy to match against.
        texts = materialize(corpus.deduplicate_texts(doc_anchors), "texts")
        seeds = _find_seeds(
            doc_anchors.join(texts.select("node"), "node", "left_semi"), repeat
        )
        seeds = materialize(
            seeds.join(doc_anchors.select("node", "row_key"), "node"), "seeds"
        )
        matches = _find_matches(corpus.join_texts(seeds, docs), repeat)
        matches = matches.groupBy("node").agg(
            array_sort(collect_set(struct("start", "end"))).alias("matches")
        )
        spans = derive_columns(
            matches, ["matches"], _merge_matches, f"repeats {_SPANS_TYPE}"
        )
        texts_with_repeats = texts.join(spans, "node", "left").filter(
            "copies > 1 OR repeats IS NOT NULL"
        )
        full_span = array(struct(lit(0).alias("start"), col("n_words").alias("end")))
        distinct_rows = doc_anchors.select("row_key", "text_key", "n_words").distinct()
        return distinct_rows.join(texts_with_repeats, "text_key").select(
            "row_key",
            when(col("copies") > 1, full_span)
            .otherwise(col("repeats"))
            .alias("repeats"),
        )

    return materialize_with_cleanup(docs.sparkSession, "repeats", compute_repeats)


def remove_repeats(docs: DataFrame, repeat: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return each input row as the struct `doc`, with its `repeats` and the remaining text.

    `kept_text` has every occurrence of every repeat removed and is otherwise unchanged; null stays
    null. `n_words` and `n_removed` count the original and the removed words. Repeats are detected
    on the input only, so removing a span may create new ones across the gap.
    """
    repeats = find_repeats(docs, repeat)
    candidate_docs, clean_docs = split_by_bloom_filter(
        corpus.pack_docs(docs), repeats, "row_key"
    )
    annotated_docs = candidate_docs.join(repeats, "row_key", "left").unionByName(
        clean_docs, allowMissingColumns=True
    )
    annotated_docs = annotated_docs.select(
        "doc",
        coalesce("repeats", array().cast(_SPANS_TYPE)).alias("repeats"),
        "doc.text",
    )
    output_schema = (
        f"repeats {_SPANS_TYPE}, kept_text string, n_words bigint, n_removed bigint"
    )
    return derive_columns(
        annotated_docs, ["text", "repeats"], _remove_spans, output_schema
    )


def _find_seeds(nodes: DataFrame, repeat: RepeatConfig) -> DataFrame:
    """Return each node's recurring anchors and the number of blocks each is split into."""
    anchors = nodes.select("node", posexplode("anchors").alias("number", "anchor"))
    duplicate_anchors = anchors.groupBy("anchor").count().filter("count > 1")
    seed = struct("number", ceil(col("count") / repeat.block_size).alias("blocks"))
    return (
        join_aggregated(anchors, duplicate_anchors, "anchor")
        .groupBy("node")
        .agg(collect_list(seed).alias("seeds"))
    )


def _find_matches(seeded_docs: DataFrame, repeat: RepeatConfig) -> DataFrame:
    contexts = map_batches(
        seeded_docs,
        lambda batches: _extract_seed_contexts(batches, repeat),
        "block bigint, divided boolean, node bigint, position int, lead int, context string",
    )
    schema = "node bigint, start int, end int, anchor bigint, fingerprint bigint"
    block_results = materialize(
        map_groups(
            contexts, ["block"], lambda seeds: _match_blocks(seeds, repeat), schema
        ),
        "matches",
    )
    windows = block_results.filter("fingerprint IS NOT NULL").withColumn(
        "key", struct("anchor", "fingerprint")
    )
    duplicate_keys = windows.groupBy("key").count().filter("count > 1")
    cross_block_matches = join_aggregated(
        windows, duplicate_keys, "key", "left_semi"
    ).drop("key")
    return block_results.filter("fingerprint IS NULL").unionByName(cross_block_matches)


def _winnow(words: Words, repeat: RepeatConfig) -> tuple[np.ndarray, ...]:
    """Return each anchor's text index, hash, position, and first and last window start, in order."""
    ngram_hashes, ngram_counts = words.grams(repeat.anchor_words)
    text_idx, start = expand_runs(np.maximum(ngram_counts - repeat.reach, 0))
    text_offset = sizes_to_offsets(ngram_counts)[text_idx]
    padded = np.concatenate([ngram_hashes, np.zeros(repeat.reach + 1, np.uint64)])
    position = (
        start
        + sliding_window_view(padded, repeat.reach + 1).argmin(1)[text_offset + start]
    )
    first = np.flatnonzero(run_start_mask(text_idx, position))
    last = np.append(first, len(start))[1:] - 1
    return (
        text_idx[first],
        ngram_hashes[(text_offset + position)[first]],
        position[first],
        start[first],
        start[last],
    )


def _extract_anchors(texts: pa.Array, repeat: RepeatConfig) -> Columns:
    words = Words(texts)
    text_idx, hashes, *_ = _winnow(words, repeat)
    return words.counts, lists(
        hashes.view(np.int64), np.bincount(text_idx, minlength=len(texts))
    )


def _extract_seed_contexts(batches: Batches, repeat: RepeatConfig) -> Iterator[Columns]:
    """Yield each seed with the context its windows span, starting `lead` words before the seed."""
    for batch in batches:
        words = Words(batch["text"])
        seeds = batch["seeds"].flatten()
        text_idx, *anchors = _winnow(words, repeat)
        row = pc.list_parent_indices(batch["seeds"]).to_numpy()
        anchor_idx = np.searchsorted(text_idx, row) + seeds.field("number").to_numpy()
        hashes, position, first, last = (values[anchor_idx] for values in anchors)
        node = batch["node"].to_numpy()[row]
        n_blocks = seeds.field("blocks").to_numpy().view(np.uint64)
        block = mix(
            extend_hashes(
                hashes,
                mix(extend_hashes(node.view(np.uint64), position.view(np.uint64)))
                % n_blocks,
            )
        )
        passages = words.passages(
            words.first[row] + first, words.first[row] + last + repeat.window
        )
        yield block.view(
            np.int64
        ), n_blocks > 1, node, position, position - first, passages


def _match_blocks(seeds: pa.RecordBatch, repeat: RepeatConfig) -> Columns:
    """Return the matches within each block, plus its distinct windows if its anchor was split."""
    words = Words(seeds["context"])
    # One row of word hashes per seed, aligned on the anchor and zero-padded outside the context.
    context_matrix = np.zeros((len(seeds), repeat.window + repeat.reach + 2), np.uint64)
    row, offset = expand_runs(words.counts)
    anchor_column = repeat.reach + 1
    first_column = anchor_column - seeds["lead"].to_numpy()
    context_matrix[row, first_column[row] + offset] = words.hashes() | 1
    block = seeds["block"].to_numpy().view(np.uint64)
    prefix_sums = np.cumsum(
        mix(
            extend_hashes(
                context_matrix, np.arange(context_matrix.shape[1], dtype=np.uint64)
            )
        ),
        axis=1,
    )

    def compute_fingerprints(
        rows: np.ndarray, start: np.ndarray | int, end: np.ndarray | int
    ) -> np.ndarray:
        return prefix_sums[rows, end - 1] - prefix_sums[rows, start - 1]

    matches = [
        np.concatenate(column)
        for column in zip(
            *_extend_seeds(context_matrix, block, compute_fingerprints, repeat)
        )
    ]

    split_rows = np.flatnonzero(seeds["divided"])
    row, offset = expand_runs(words.counts[split_rows] - repeat.window + 1)
    row, start = split_rows[row], first_column[split_rows[row]] + offset
    window_hashes = compute_fingerprints(row, start, start + repeat.window)
    _, unique_idx = np.unique(
        extend_hashes(block[row], window_hashes), return_index=True
    )
    row, start, window_hashes = (
        row[unique_idx],
        start[unique_idx],
        window_hashes[unique_idx],
    )
    anchor_hashes = compute_fingerprints(
        row, anchor_column, anchor_column + repeat.anchor_words
    )

    null_keys = pa.nulls(len(matches[0]), pa.int64())
    keys = [
        pa.concat_arrays([null_keys, pa.array(values.view(np.int64))])
        for values in (anchor_hashes, window_hashes)
    ]
    row, start, end = map(
        np.concatenate, zip(matches, (row, start, start + repeat.window))
    )
    shift = seeds["position"].to_numpy()[row] - anchor_column
    return seeds["node"].to_numpy()[row], start + shift, end + shift, *keys


def _extend_seeds(
    context_matrix: np.ndarray,
    block: np.ndarray,
    compute_fingerprints,
    repeat: RepeatConfig,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the rows, start columns and end columns of matches covering every window two rows share.

    Each seed is extended against a reference row, the first in its group. Two rows that share a
    window missing from the reference diverge from it at the same word, so they are regrouped once
    the seed is extended to that word. Seeds only grow and never exceed one window, which bounds the
    number of iterations.
    """
    columns = np.arange(context_matrix.shape[1])
    row = np.arange(len(context_matrix))
    start = np.full(len(context_matrix), repeat.reach + 1)
    end = start + repeat.anchor_words
    while len(row):
        group_key = extend_hashes(block[row], compute_fingerprints(row, start, end))
        order = np.lexsort([row, group_key])
        order = order[run_start_mask(group_key[order], row[order])]
        is_group_start = run_start_mask(group_key[order])
        reference_row = row[order[is_group_start]][
            np.cumsum(is_group_start)[~is_group_start] - 1
        ]
        row, start, end = (
            values[order[~is_group_start]] for values in (row, start, end)
        )

        is_mismatch = (context_matrix[row] != context_matrix[reference_row]) | (
            context_matrix[row] == 0
        )
        left = columns[-1] - (is_mismatch & (columns < start[:, None]))[:, ::-1].argmax(
            1
        )
        right = (is_mismatch & (columns >= start[:, None])).argmax(1)
        covers_window = right - left > repeat.window
        for matched_rows in (row, reference_row):
            yield np.unique(
                np.stack(
                    [
                        matched_rows[covers_window],
                        left[covers_window] + 1,
                        right[covers_window],
                    ]
                ),
                axis=1,
            )

        can_extend_left = (context_matrix[row, left] != 0) & (
            end - left <= repeat.window
        )
        can_extend_right = (
            (context_matrix[row, right] != 0)
            & (right - start < repeat.window)
            & (right >= end)
        )
        row = np.concatenate([row[can_extend_left], row[can_extend_right]])
        start = np.concatenate([left[can_extend_left], start[can_extend_right]])
        end = np.concatenate([end[can_extend_left], right[can_extend_right] + 1])


def _merge_matches(matches: pa.ListArray) -> Columns:
    """Merge overlapping or adjacent spans in each document's sorted matches."""
    row = pc.list_parent_indices(matches).to_numpy()
    spans = matches.flatten()
    start = spans.field("start").to_numpy()
    end = spans.field("end").to_numpy()
    row_offset = row << 32
    running_max_end = np.maximum.accumulate(row_offset + end)
    first = np.flatnonzero(row_offset + start > np.append(-1, running_max_end[:-1]))
    last = np.append(first, len(row))[1:] - 1
    merged = pa.StructArray.from_arrays(
        [start[first], (running_max_end - row_offset)[last].astype(np.int32)],
        ["start", "end"],
    )
    return [lists(merged, np.bincount(row[first], minlength=len(matches)))]


def _remove_spans(texts: pa.Array, repeats: pa.ListArray) -> Columns:
    """Remove each span with its trailing whitespace, or its leading whitespace if it ends the text."""
    words = Words(texts)
    kept_texts = texts.to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row, spans in enumerate(repeats.to_pylist()):
        if spans:
            span_bounds = [
                words.first[row] + span[field]
                for span in spans
                for field in ("start", "end")
            ]
            boundaries = [words.first[row], *span_bounds, words.first[row + 1]]
            kept_spans = [
                (start, end)
                for start, end in zip(boundaries[::2], boundaries[1::2])
                if start < end
            ]
            segments = [
                words.data[words.starts[start] : words.starts[end]]
                for start, end in kept_spans[:-1]
            ]
            segments += [
                words.data[words.starts[start] : words.ends[end - 1]]
                for start, end in kept_spans[-1:]
            ]
            kept_texts[row], n_removed[row] = b"".join(segments).decode(), sum(
                span_bounds[1::2]
            ) - sum(span_bounds[::2])
    return repeats, kept_texts, words.counts, n_removed
