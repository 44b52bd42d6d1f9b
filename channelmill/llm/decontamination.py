"""Detect benchmark contamination using sliding-window SimHash and multi-index Hamming search.

Texts are compared as word shingles, ignoring case and punctuation. Shingles shared by many items
are down-weighted, so a common template contributes little to a match. A window slides over every
position of every document, and its SimHash is computed from prefix sums. Item lengths are bucketed
into a few window sizes, each within 20% of the item length; an item is indexed by its first and
last window of that size. The search returns every window within the Hamming radius of an indexed
window, which covers items that appear verbatim.

An edit can move a fingerprint beyond any practical radius, so each item is also indexed by its rarest
shingles (anchors), chosen so that no span can reach the threshold without containing one. Every
item-length span around an anchor is compared with the item, so there are no false negatives.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.llm.arrays import (
    lengths_to_offsets,
    owners,
    ranges,
    find_run_offsets,
    rebatch_by_text_size,
)
from channelmill.llm.documents import join_to_documents, doc_key, sanitized_text
from channelmill.llm.words import Words
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import union_all
from channelmill.sources.scratch import materialize

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_MAX_WEIGHT = 4
_VOTE_BATCH_SIZE = 2048
_WINDOW_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8)
_HITS_SCHEMA = pa.schema(
    {
        "doc_key": pa.int64(),
        "item_key": pa.int64(),
        "first_word": pa.int64(),
        "words": pa.int64(),
        "similarity": pa.float64(),
    }
)


class HammingIndex:
    """Hamming radius search over 64-bit fingerprints, using multi-index hashing (Norouzi et al., 2012).

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in one of their four
    blocks. Each block's table therefore stores an entry in every bucket within that distance of its value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in self._blocks(fingerprints):
            buckets = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(buckets, minlength=_BLOCK_VALUES)
            offsets = lengths_to_offsets(counts).astype(np.int32)
            entries = (np.argsort(buckets) // len(flip_masks)).astype(np.int32)
            # Most buckets hold at most one entry, so store the first fingerprint inline.
            first_fingerprints = fingerprints[entries.take(offsets[:-1], mode="clip")]
            self._tables.append(
                (counts > 0, counts > 1, first_fingerprints, offsets, entries)
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the radius."""
        matches = set()
        for block, (has_any, has_multiple, first_fingerprints, offsets, entries) in zip(
            self._blocks(queries), self._tables
        ):
            candidates = np.flatnonzero(has_any.take(block))
            buckets = block[candidates].astype(np.intp)
            matches_first = (
                np.bitwise_count(
                    first_fingerprints.take(buckets) ^ queries.take(candidates)
                )
                <= self._radius
            )
            candidates = candidates.compress(matches_first | has_multiple.take(buckets))
            starts = offsets[block[candidates]]
            counts = offsets[1:][block[candidates]] - starts
            query_idx = np.repeat(candidates, counts)
            entry_idx = entries[ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            matches.update(
                zip(
                    query_idx[within_radius].tolist(), entry_idx[within_radius].tolist()
                )
            )
        return matches


def _compute_cumulative_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the signed shingle weights for each of the 64 bits.

    The sums start at the midpoint of their dtype's range, so no lane borrows from its neighbour when
    several are added at once as a packed 64-bit integer.
    """
    lane_dtype = np.dtype(
        np.uint16 if len(shingles) * _MAX_WEIGHT < 1 << 15 else np.uint32
    )
    byte_to_signs = (2 * _BYTE_TO_BITS.astype(lane_dtype)).view(np.uint64) - np.ones(
        8, lane_dtype
    ).view(np.uint64)
    votes = np.empty((len(shingles) + 1, 8 * lane_dtype.itemsize), np.uint64)
    votes[0].view(lane_dtype)[:] = 1 << 8 * lane_dtype.itemsize - 1
    signs = byte_to_signs.take(shingles.view(np.uint8), axis=0).reshape(
        len(shingles), -1
    )
    np.multiply(signs, weights.astype(np.uint64)[:, None], out=votes[1:])
    return np.cumsum(votes, axis=0, out=votes).view(lane_dtype)


def compute_window_simhashes(
    shingles: np.ndarray, weights: np.ndarray, sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Return the SimHash of every sliding window, keyed by window size in shingles."""
    step = max(_VOTE_BATCH_SIZE, *sizes)
    chunks_by_size = {size: [] for size in sizes}
    for batch_start in range(0, len(shingles), step):
        batch_slice = slice(batch_start, batch_start + step + max(sizes) - 1)
        votes = _compute_cumulative_votes(shingles[batch_slice], weights[batch_slice])
        for size, chunks in chunks_by_size.items():
            end_votes = votes[size : step + size]
            chunks.append(
                np.packbits(end_votes > votes[: len(end_votes)]).view(np.uint64)
            )
    return {size: np.concatenate(chunks) for size, chunks in chunks_by_size.items()}


def _choose_window_size(num_shingles: int) -> int:
    """Return the largest window size that fits an item, from a series growing by about 25% per step."""
    size = 1
    while (next_size := max(size + 1, size * 5 // 4)) <= num_shingles:
        size = next_size
    return size


@dataclass(frozen=True)
class _BenchmarkItem:
    key: int
    shingles: np.ndarray


class _AnchorIndex:
    """Inverted index of anchor shingles that finds every region where a span could reach the threshold.

    A Dice similarity of ``t`` requires an overlap of at least ``t / (2 - t)`` of the item's weight. The
    total weight of the non-anchor shingles is below that bound.
    """

    def __init__(
        self, items: list[_BenchmarkItem], weights: list[np.ndarray], threshold: float
    ):
        self._sizes = np.array([len(item.shingles) for item in items])
        self._needed = np.floor(
            np.array([item_weights.sum() for item_weights in weights])
            * threshold
            / (2 - threshold)
        )
        codes, unique_shingles = pd.factorize(
            np.concatenate([item.shingles for item in items])
        )
        frequencies = np.bincount(codes)
        offsets = lengths_to_offsets(self._sizes)
        is_anchor = np.zeros(len(codes), bool)
        for start, item_weights, min_overlap in zip(offsets, weights, self._needed):
            most_common_first = np.lexsort(
                (-frequencies[codes[start : start + len(item_weights)]], item_weights)
            )
            is_anchor[start + most_common_first] = (
                item_weights[most_common_first].cumsum() >= min_overlap
            )
        self._known = pd.Index(unique_shingles)
        self._items = owners(offsets)[is_anchor][np.argsort(codes[is_anchor])]
        self._bounds = lengths_to_offsets(
            np.bincount(codes[is_anchor], minlength=len(unique_shingles))
        )

    def search(
        self, shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return candidate regions as (text index, item index, start shingle, exclusive end shingle)."""
        codes = self._known.get_indexer(shingles)
        matched = np.flatnonzero(codes >= 0)
        cumulative_weights = lengths_to_offsets(weights[matched])
        posting_starts = self._bounds[codes[matched]]
        counts = self._bounds[codes[matched] + 1] - posting_starts
        positions = np.repeat(matched, counts)
        item_idx = self._items[ranges(posting_starts, counts)]
        text_idx = offsets.searchsorted(positions, "right") - 1
        starts = np.maximum(positions - self._sizes[item_idx] + 1, offsets[text_idx])
        ends = np.minimum(positions + self._sizes[item_idx], offsets[text_idx + 1])
        max_overlap = (
            cumulative_weights[matched.searchsorted(ends)]
            - cumulative_weights[matched.searchsorted(starts)]
        )

        candidates = np.vstack(
            [text_idx, item_idx, starts - offsets[text_idx], ends - offsets[text_idx]]
        )
        candidates = candidates.compress(max_overlap >= self._needed[item_idx], axis=1)
        candidates = candidates.take(np.argsort(candidates[1], kind="stable"), axis=1)
        run_offsets = find_run_offsets(candidates[1] * len(offsets) + candidates[0])
        return zip(
            *candidates[:3, run_offsets[:-1]].tolist(),
            candidates[3, run_offsets[1:] - 1].tolist(),
        )


class _ItemSearchIndex:
    """Shingle weights and search indexes for benchmark items with the same shingle width."""

    def __init__(
        self,
        items: list[_BenchmarkItem],
        width: int,
        radius: int,
        threshold: float,
        shared_shingles: np.ndarray,
        shared_weights: np.ndarray,
    ):
        self._items, self._width = items, width
        self._shared = pd.Index(shared_shingles)
        self._weights = np.append(shared_weights, _MAX_WEIGHT).astype(np.int8)
        self._anchors = _AnchorIndex(
            items, [self._weigh(item.shingles) for item in items], threshold
        )
        locations = defaultdict(list)
        fingerprints = defaultdict(list)
        for item_idx, item in enumerate(items):
            size = _choose_window_size(len(item.shingles))
            simhashes = compute_window_simhashes(
                item.shingles, self._weigh(item.shingles), [size]
            )[size]
            for offset in {0, len(simhashes) - 1}:
                locations[size].append((item_idx, offset))
                fingerprints[size].append(simhashes[offset])
        self._indexes = {
            size: (HammingIndex(np.array(fingerprints[size]), radius), locations[size])
            for size in locations
        }

    def _weigh(self, shingles: np.ndarray) -> np.ndarray:
        return self._weights[self._shared.get_indexer(shingles)]

    def _candidates(
        self, shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to the item start positions implied by SimHash window matches."""
        max_size = max(self._indexes)
        step = max(_WINDOW_BATCH_SIZE, max_size)
        starts = defaultdict(set)
        for batch_start in range(0, len(shingles), step):
            batch_slice = slice(batch_start, batch_start + step + max_size - 1)
            simhashes = compute_window_simhashes(
                shingles[batch_slice], weights[batch_slice], self._indexes.keys()
            )
            for size, (index, locations) in self._indexes.items():
                for window_idx, entry_idx in index.search(simhashes[size][:step]):
                    text_idx = (
                        int(offsets.searchsorted(batch_start + window_idx, "right")) - 1
                    )
                    if batch_start + window_idx + size <= offsets[text_idx + 1]:
                        item_idx, item_offset = locations[entry_idx]
                        starts[text_idx, item_idx].add(
                            max(
                                batch_start
                                + window_idx
                                - item_offset
                                - int(offsets[text_idx]),
                                0,
                            )
                        )
        return starts

    def _similarities(self, item: _BenchmarkItem, shingles: np.ndarray) -> np.ndarray:
        """Return the weighted Dice similarity of the item-length span at each position. Trailing spans are shorter."""
        size = len(item.shingles)
        weights = self._weigh(shingles)
        item_shingles, item_counts = np.unique(item.shingles, return_counts=True)
        codes = np.minimum(item_shingles.searchsorted(shingles), len(item_shingles) - 1)
        positions = np.flatnonzero(item_shingles[codes] == shingles)
        positions = positions[np.argsort(codes[positions], kind="stable")]
        # Multiset intersection: a shingle counts only in spans with fewer earlier occurrences than the item contains.
        prior_idx = np.arange(len(positions)) - item_counts[codes[positions]]
        prior_positions = positions.take(prior_idx, mode="clip")
        prior_positions[
            (prior_idx < 0) | (codes[prior_positions] != codes[positions])
        ] = -1
        overlap_deltas = np.bincount(
            np.maximum(prior_positions, positions - size) + 1,
            weights[positions],
            len(shingles) + 1,
        )
        overlap_deltas[positions + 1] -= weights[positions]
        cumulative_weights = lengths_to_offsets(weights)
        span_weights = (
            cumulative_weights.take(np.arange(len(shingles)) + size, mode="clip")
            - cumulative_weights[:-1]
        )
        return (
            2
            * overlap_deltas.cumsum()[:-1]
            / (self._weigh(item.shingles).sum() + span_weights)
        )

    def _best_stretch(
        self,
        item: _BenchmarkItem,
        shingles: np.ndarray,
        candidate_starts: Collection[int],
        region_start: int,
        region_end: int,
    ) -> tuple[int, float]:
        """Return (start, similarity) for an exact match at a candidate start, or else for the region's best span."""
        for start in sorted(candidate_starts):
            if np.array_equal(
                shingles[start : start + len(item.shingles)], item.shingles
            ):
                return start, 1.0
        similarities = self._similarities(
            item, shingles[region_start : region_end + len(item.shingles)]
        )[: region_end - region_start]
        return region_start + int(similarities.argmax()), float(similarities.max())

    def best_matches(self, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (text index, item key, first word, word count, similarity) for each candidate text-item pair."""
        text_ends = np.where(
            words.counts >= self._width, words.bounds[1:], words.bounds[:-1]
        )
        shingles, offsets = words.shingles(words.bounds[:-1], text_ends, self._width)
        weights = self._weigh(shingles)
        candidate_starts = self._candidates(shingles, weights, offsets)
        for text_idx, item_idx, region_start, region_end in self._anchors.search(
            shingles, weights, offsets
        ):
            item = self._items[item_idx]
            text_shingles = shingles[offsets[text_idx] : offsets[text_idx + 1]]
            start, similarity = self._best_stretch(
                item,
                text_shingles,
                candidate_starts.get((text_idx, item_idx), ()),
                region_start,
                region_end,
            )
            yield text_idx, item.key, start, min(
                len(item.shingles), len(text_shingles) - start
            ) + self._width - 1, similarity


def _iter_items_with_width(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[int, _BenchmarkItem]]:
    words = Words.alphanumeric(batch["text"])
    shingles, offsets = words.shingles(words.bounds[:-1], words.bounds[1:], width)
    for key, word_count, item_shingles in zip(
        batch["item_key"].to_pylist(),
        words.counts.tolist(),
        np.split(shingles, offsets[1:-1]),
    ):
        if word_count:
            yield min(word_count, width), _BenchmarkItem(key, item_shingles)


def _with_shingle_weights(items: DataFrame, width: int) -> DataFrame:
    """Add a ``shared`` column listing the shingles that also occur in other items, with their reduced weights."""

    def extract_distinct_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            batch_items = [item for _, item in _iter_items_with_width(batch, width)]
            yield pa.record_batch(
                [
                    [item.key for item in batch_items],
                    [np.unique(item.shingles).view(np.int64) for item in batch_items],
                ],
                pa.schema({"item_key": pa.int64(), "shingles": pa.list_(pa.int64())}),
            )

    item_shingles = items.mapInArrow(
        extract_distinct_shingles, "item_key long, shingles array<long>"
    )
    item_shingles = item_shingles.select(
        "item_key", F.explode("shingles").alias("shingle")
    )
    weight = F.greatest(F.lit(1), _MAX_WEIGHT - F.floor(F.log2("count"))).alias(
        "weight"
    )
    weights = (
        item_shingles.groupBy("shingle")
        .count()
        .where("count > 1")
        .select("shingle", weight)
    )
    shared_by_item = join_skewed(item_shingles, weights, "shingle").groupBy("item_key")
    return items.join(
        shared_by_item.agg(
            F.collect_list(F.struct("shingle", "weight")).alias("shared")
        ),
        "item_key",
        "left",
    )


def _scan_documents(
    docs: DataFrame, items: pa.Table, width: int, radius: int, threshold: float
) -> DataFrame:
    """Broadcast one block of benchmark items and scan the documents for matches in a single pass."""
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items.combine_chunks())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = broadcast_items.value["shared"].combine_chunks().flatten()
        shingles, first_idx = np.unique(
            shared.field("shingle").to_numpy().view(np.uint64), return_index=True
        )
        items_by_width = defaultdict(list)
        for batch in rebatch_by_text_size(broadcast_items.value.to_batches()):
            for item_width, item in _iter_items_with_width(batch, width):
                items_by_width[item_width].append(item)
        weights = shared.field("weight").to_numpy()[first_idx]
        indexes = [
            _ItemSearchIndex(group, size, radius, threshold, shingles, weights)
            for size, group in items_by_width.items()
        ]

        for batch in rebatch_by_text_size(batches):
            words, doc_keys = (
                Words.alphanumeric(batch["text"]),
                batch["doc_key"].to_pylist(),
            )
            matches = [
                (doc_keys[text_idx], *match)
                for index in indexes
                for text_idx, *match in index.best_matches(words)
            ]
            if hits := [match for match in matches if match[-1] >= threshold]:
                yield pa.record_batch(list(zip(*hits)), _HITS_SCHEMA)

    texts = docs.select(doc_key(), sanitized_text().alias("text"))
    return texts.mapInArrow(
        scan_partition,
        "doc_key long, item_key long, first_word long, words long, similarity double",
    )


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    radius: int = 11,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return ``doc_key`` and ``leaks`` for each contaminated document."""
    keyed_items = benchmark.select(
        "item_id", sanitized_text().alias("text")
    ).withColumn("item_key", F.xxhash64("text"))
    with Workspace(docs.sparkSession) as workspace:
        distinct_items = workspace.materialize(
            keyed_items.select("item_key", "text").distinct()
        )
        items, metrics = workspace.measure(
            _with_shingle_weights(distinct_items, width),
            bytes=F.sum(F.octet_length("text") + 256),
        )
        num_blocks = math.ceil((metrics["bytes"] or 1) / block_bytes)
        hits = []
        for block in range(num_blocks):
            block_items = items.where(
                F.pmod("item_key", F.lit(num_blocks)) == block
            ).toArrow()
            hits.append(
                workspace.materialize(
                    _scan_documents(docs, block_items, width, radius, threshold)
                )
            )
        leak = F.struct("item_id", "first_word", "words", "similarity")
        hits_with_ids = join_skewed(
            union_all(hits).distinct(),
            keyed_items.select("item_key", "item_id").distinct(),
            "item_key",
        )
        return materialize(
            hits_with_ids.groupBy("doc_key").agg(
                F.sort_array(F.collect_list(leak)).alias("leaks")
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the maximum ``similarity`` and the ``leaks`` for every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak holds an ``item_id`` and the ``first_word``
    (zero-based), ``words`` and ``similarity`` of its best-matching span in the document; ties go to the
    earliest span. Every span that meets the threshold is detected, regardless of edits. Options:

    - ``threshold`` (0.8): minimum weighted Dice similarity of a leak.
    - ``width`` (5): words per shingle. Shorter items must match word for word.
    - ``radius`` (11): maximum Hamming distance between fingerprints. Does not affect the result.
    - ``block_bytes`` (2 MiB): size of each broadcast block of the benchmark. Each block requires one
      pass over the documents. Does not affect the result.

    Null texts and texts without words never match, on either side. Duplicate items count once, duplicate
    documents each get an output row, and ids may be null. An empty benchmark flags no documents.
    """
    leaks = F.coalesce("leaks", F.array())
    return join_to_documents(
        docs.select("doc_id", "text"), _find_leaks(docs, benchmark, **options)
    ).select(
        "doc.doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    return join_to_documents(
        docs, _find_leaks(docs, benchmark, **options).select("doc_key"), "left_anti"
    ).select("doc.*")
