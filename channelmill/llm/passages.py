"""Deduplicate passages across documents using paragraph-level MinHash LSH.

A paragraph is a line, or a run of shorter lines, that meets the minimum word count. Its MinHash
signature is split into bands, paragraphs that share a band become candidates, and candidates are
verified by the exact Jaccard similarity of their shingles. Each connected component's text is kept
in one canonical document and removed from all others.

Paragraph matching misses passages that are embedded in a paragraph or span many short lines. To
detect these, overlapping word n-grams are also selected from each text based only on their content
(winnowing; Schleimer et al., 2003). Exact duplicate n-grams are removed in the same way as
paragraphs, and each removed span is extended word by word to cover the full duplicate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.graph.algorithms import compute_component_labels
from channelmill.llm.arrays import (
    get_bytes_and_offsets,
    mix64,
    owners,
    ranges,
    find_run_offsets,
    rebatch_by_text_size,
)
from channelmill.llm.documents import doc_key, sanitized_text
from channelmill.llm.expressions import let
from channelmill.llm.neighbourhoods import connect_neighbours
from channelmill.llm.words import Words, compute_minhash_signatures
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed
from channelmill.sources.scratch import materialize

_SPAN_SCHEMA = "doc_id long, doc_key long, start long, end long, set_id long"


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the ``(bands, rows)`` that meet the target recall, maximizing rows to minimize false positives."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
    )


@dataclass(frozen=True)
class PassageDedupConfig:
    """Matching criteria for passage deduplication.

    Paragraphs of at least ``min_words`` words match when the Jaccard similarity of their ``width``-word
    shingles reaches ``threshold``. Exact duplicates of at least ``sure_words`` words are always detected,
    at any offset, and those shorter than ``min_words`` never are. Detected duplicates are removed in full.
    """

    threshold: float = 0.8
    width: int = 5
    min_words: int = 40
    sure_words: int = 50
    recall: float = 0.999
    max_hashes: int = 96
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.sure_words:
            raise ValueError("min_words must be positive and at most sure_words.")


def _find_paragraph_bounds(
    words: Words, texts: pa.Array, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open word range of each line or run of short lines with at least ``min_words`` words.

    Each run is considered both as a whole and split at blank lines.
    """
    line_breaks = words.byte_starts.searchsorted(
        np.flatnonzero(get_bytes_and_offsets(texts)[0] == 10)
    )
    line_bounds = np.union1d(words.bounds, line_breaks)
    is_long_line = np.diff(line_bounds) >= min_words
    run_bounds = np.unique(
        np.concatenate(
            [
                words.bounds,
                line_bounds[:-1][is_long_line],
                line_bounds[1:][is_long_line],
            ]
        )
    )
    section_bounds = np.union1d(run_bounds, line_breaks[1:][np.diff(line_breaks) == 0])
    starts, ends = np.unique(
        np.hstack(
            [[bounds[:-1], bounds[1:]] for bounds in (run_bounds, section_bounds)]
        ),
        axis=1,
    )
    return starts[ends - starts >= min_words], ends[ends - starts >= min_words]


def _reduce_sliding_windows(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    return ufunc.reduce(
        [
            values[shift : len(values) - window_size + 1 + shift]
            for shift in range(window_size)
        ]
    )


def _winnow_ngrams(
    words: Words, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and hashes of the n-grams with the minimum hash in each sliding window."""
    counts = np.maximum(words.counts - ngram_size + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    hashes = words.span_hashes(starts, starts + ngram_size)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    window_minima = _reduce_sliding_windows(
        np.minimum, np.pad(hashes, (0, window_size - 1)), window_size
    )
    window_minima[
        np.pad(text_indices, (0, window_size - 1), constant_values=-1)[
            window_size - 1 :
        ]
        != text_indices
    ] = 0
    is_selected = (
        _reduce_sliding_windows(
            np.maximum, np.pad(window_minima, (window_size - 1, 0)), window_size
        )
        == hashes
    )
    starts = starts[is_selected]
    hashes = hashes[is_selected]
    # Merge consecutive identical n-grams, or highly repetitive text would emit one per word.
    run_offsets = find_run_offsets(hashes + text_indices[is_selected].view(np.uint64))
    return (
        starts[run_offsets[:-1]],
        starts[run_offsets[1:] - 1] + ngram_size,
        hashes[run_offsets[:-1]].view(np.int64),
    )


def _extract_passages(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Extract paragraphs with their LSH ``bands`` and winnowed n-grams with empty ``bands``.

    Identical passages share a ``set_id``. A duplicate extends at most ``lead`` characters before its
    first n-gram and ``trail`` characters after its last.
    """
    num_bands, rows_per_band = tune_bands(
        config.threshold, config.recall, config.max_hashes
    )
    context_words = config.sure_words - config.min_words

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts = pc.utf8_lower(batch["text"])
            words = Words.between_spaces(texts)
            word_starts, word_ends = _find_paragraph_bounds(
                words, texts, config.min_words
            )
            signatures = compute_minhash_signatures(
                *words.shingles(word_starts, word_ends, config.width),
                num_bands * rows_per_band,
                config.seed,
            )
            band_keys = (
                mix64(signatures).reshape(-1, rows_per_band).sum(1).view(np.int64)
            )
            ngrams = _winnow_ngrams(words, config.min_words, context_words + 1)
            word_starts, word_ends, set_ids = map(
                np.concatenate,
                zip(
                    (word_starts, word_ends, words.digests(word_starts, word_ends)),
                    ngrams,
                ),
            )

            char_starts, char_ends = words.char_positions(texts)
            band_offsets = np.minimum(
                np.arange(len(set_ids) + 1) * num_bands, len(band_keys)
            ).astype(np.int32)
            doc_indices = owners(words.bounds)[word_starts]
            start = char_starts[word_starts]
            end = char_ends[word_ends - 1]
            lead = (
                start
                - char_starts[
                    np.maximum(word_starts - context_words, words.bounds[doc_indices])
                ]
            )
            trail = (
                char_ends[
                    np.minimum(word_ends + context_words, words.bounds[doc_indices + 1])
                    - 1
                ]
                - end
            )
            documents = batch.drop_columns("text").take(doc_indices)
            yield pa.record_batch(
                [
                    *documents.columns,
                    start,
                    end,
                    set_ids,
                    lead,
                    trail,
                    pa.ListArray.from_arrays(band_offsets, band_keys),
                ],
                [
                    "doc_id",
                    "doc_key",
                    "start",
                    "end",
                    "set_id",
                    "lead",
                    "trail",
                    "bands",
                ],
            )

    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), doc_key(), sanitized_text().alias("text")
    )
    return texts.mapInArrow(
        extract_from_batches,
        f"{_SPAN_SCHEMA}, lead long, trail long, bands array<long>",
    )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return text.substr((start + 1).cast("int"), (end - start).cast("int"))


def _build_collision_edges(paragraphs: DataFrame) -> DataFrame:
    """Connect colliding paragraphs with an edge from each to the lowest ``set_id`` in every shared LSH bucket."""
    buckets = paragraphs.select(
        F.col("set_id").alias("source"), F.explode("bands").alias("band")
    )
    bucket_id_ranges = buckets.groupBy("band").agg(
        F.min("source").alias("target"), F.max("source").alias("highest")
    )
    edges = join_skewed(buckets, bucket_id_ranges.filter("target < highest"), "band")
    return edges.select("source", "target").filter("source != target").distinct()


def _find_similar_paragraphs(
    docs: DataFrame,
    paragraphs: DataFrame,
    config: PassageDedupConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``set_id`` of each paragraph with a near-duplicate, and the lowest ``doc_id`` in its component."""
    first_location = F.min(F.struct("doc_id", "doc_key", "start", "end")).alias("place")
    unique_paragraphs = workspace.materialize(
        paragraphs.groupBy("set_id").agg(
            first_location, F.first("bands").alias("bands")
        )
    )
    neighbours = compute_component_labels(
        workspace.materialize(_build_collision_edges(unique_paragraphs)), workspace
    ).toDF("set_id", "neighbourhood")
    candidates = workspace.materialize(
        neighbours.join(unique_paragraphs.select("set_id", "place.*"), "set_id")
    )
    workspace.release(unique_paragraphs)
    text = _slice_text(F.col("text"), F.col("start"), F.col("end")).alias("text")
    members = join_skewed(
        docs.select(doc_key(), sanitized_text().alias("text")), candidates, "doc_key"
    )
    members = members.select(
        "set_id", "neighbourhood", text, F.lit(1).alias("copies")
    ).distinct()
    labels = connect_neighbours(members, config.threshold, config.width, workspace)
    labelled = workspace.materialize(
        labels.join(candidates, "set_id").select("set_id", "label", "doc_id")
    )
    canonical_docs = labelled.groupBy("label").agg(F.min("doc_id").alias("doc_id"))
    return join_skewed(labelled.drop("doc_id"), canonical_docs, "label").drop("label")


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge spans that overlap or are at most one character apart, given independently sorted starts and ends."""
    last_index = F.size(starts) - 1
    merged_starts = F.filter(
        starts,
        lambda start, index: F.when(index > 0, start > ends[index - 1] + 1).otherwise(
            True
        ),
    )
    merged_ends = F.filter(
        ends,
        lambda end, index: F.when(
            index < last_index, starts[index + 1] > end + 1
        ).otherwise(True),
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge the spans of each ``doc_key`` into a ``removed_spans`` array."""
    bound_cols = [
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    ]
    bounds_by_doc = (
        spans.select("doc_key", "start", "end")
        .distinct()
        .groupBy("doc_key")
        .agg(F.struct(*bound_cols).alias("all"))
    )
    merged = let(
        F.col("all"), lambda bounds: _merge_spans(bounds["start"], bounds["end"])
    )
    return bounds_by_doc.select("doc_key", merged.alias("removed_spans"))


def _select_canonical_documents(occurrences: DataFrame) -> DataFrame:
    """Return each ``set_id`` found in multiple documents, with the lowest ``doc_id`` as its ``keeper``."""
    doc_id_ranges = occurrences.groupBy("set_id").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    return doc_id_ranges.filter("keeper < last").drop("last")


def _find_context_spans(ngrams: DataFrame, removed_spans: DataFrame) -> DataFrame:
    """Return context spans for all occurrences of n-grams that are removed somewhere without their full context."""
    start, end = F.col("start"), F.col("end")
    context_spans = ngrams.withColumns(
        {"start": start - F.col("lead"), "end": end + F.col("trail")}
    )
    duplicates = join_skewed(
        context_spans.filter("doc_id > keeper"), removed_spans.hint("merge"), "doc_key"
    )
    is_covered = F.exists(
        "removed_spans", lambda span: (span["start"] <= start) & (end <= span["end"])
    )
    return join_skewed(
        context_spans,
        duplicates.filter(~is_covered).select("set_id").distinct(),
        "set_id",
    )


def _extract_span_ngrams(
    docs: DataFrame, spans: DataFrame, ngram_size: int
) -> DataFrame:
    """Extract every n-gram of ``ngram_size`` words within the given spans, one per starting word."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts = pc.utf8_lower(batch["text"])
            words = Words.between_spaces(texts)
            word_starts = ranges(
                words.bounds[:-1], np.maximum(words.counts - ngram_size + 1, 0)
            )
            char_starts, char_ends = words.char_positions(texts)
            *doc_cols, offset = (
                batch.drop_columns("text")
                .take(owners(words.bounds)[word_starts])
                .columns
            )
            set_ids = words.span_hashes(word_starts, word_starts + ngram_size).view(
                np.int64
            )
            yield pa.record_batch(
                [
                    *doc_cols,
                    pc.add(offset, char_starts[word_starts]),
                    pc.add(offset, char_ends[word_starts + ngram_size - 1]),
                    set_ids,
                ],
                ["doc_id", "doc_key", "start", "end", "set_id"],
            )

    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), doc_key(), sanitized_text().alias("text")
    )
    text = _slice_text(F.col("text"), F.col("start"), F.col("end")).alias("text")
    return (
        join_skewed(texts, spans, "doc_key")
        .select("doc_id", "doc_key", "start", text)
        .mapInArrow(extract_from_batches, _SPAN_SCHEMA)
    )


def _find_repeated_spans(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return ``doc_key`` and ``removed_spans`` for documents with duplicate passages to remove."""
    with Workspace(docs.sparkSession) as workspace:
        passages = workspace.materialize(_extract_passages(docs, config))
        near_duplicates = _find_similar_paragraphs(
            docs, passages.filter("size(bands) > 0"), config, workspace
        )
        occurrences = passages.select("set_id", "doc_id").unionByName(near_duplicates)
        canonical_docs = workspace.materialize(_select_canonical_documents(occurrences))
        passage_spans = passages.withColumn("is_stretch", F.size("bands") == 0).drop(
            "bands"
        )
        shared_passages = workspace.materialize(
            join_skewed(passage_spans, canonical_docs, "set_id")
        )
        workspace.release(passages, canonical_docs)
        removed_spans = workspace.materialize(
            _merge_spans_by_document(shared_passages.filter("doc_id > keeper"))
        )

        # Skip winnowing near the boundaries of removed spans to find the full extent of each duplicate.
        context_spans = _merge_spans_by_document(
            _find_context_spans(shared_passages.filter("is_stretch"), removed_spans)
        ).select("doc_key", F.inline("removed_spans"))
        ngrams = workspace.materialize(
            _extract_span_ngrams(
                docs, workspace.materialize(context_spans), config.min_words
            )
        )
        boundary_spans = join_skewed(
            ngrams, workspace.materialize(_select_canonical_documents(ngrams)), "set_id"
        ).filter("doc_id > keeper")
        initial_spans = removed_spans.select("doc_key", F.inline("removed_spans"))
        return materialize(
            _merge_spans_by_document(
                initial_spans.unionByName(boundary_spans.select(initial_spans.columns))
            )
        )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_chars`` and ``removed_spans`` for every input row.

    All occurrences of a passage are kept in the lowest-ID document that contains it or a near-duplicate.
    Matching ignores case and whitespace type. Spans are half-open ``[start, end)`` ranges of zero-based
    code point offsets, and the surrounding whitespace is preserved.

    Null and empty texts are returned unchanged. Rows with the same ID are treated as one document, so
    duplicate rows get the same result. Rows with a null ID are unchanged and excluded from matching.
    """
    spans = F.col("removed_spans")
    text = sanitized_text()
    retained_starts = F.concat(F.array(F.lit(0)), spans["end"])
    retained_ends = F.concat(spans["start"], F.array(F.length(text)))
    retained_segments = let(
        text,
        lambda full_text: F.zip_with(
            retained_starts,
            retained_ends,
            lambda start, end: _slice_text(full_text, start, end),
        ),
    )
    removed_chars = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    # Use a sort-merge join: array columns are much smaller on disk than in memory, so a size-based broadcast is unsafe.
    duplicate_spans = _find_repeated_spans(docs, config).hint("merge")
    docs_with_spans = join_skewed(
        docs.select("doc_id", "text", doc_key()), duplicate_spans, "doc_key", "left"
    )
    return docs_with_spans.select(
        "doc_id",
        F.when(spans.isNull(), F.col("text"))
        .otherwise(F.array_join(retained_segments, ""))
        .alias("text"),
        F.coalesce(removed_chars, F.lit(0)).alias("removed_chars"),
        F.coalesce(spans, F.array()).alias("removed_spans"),
    )
