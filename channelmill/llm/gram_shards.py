"""Shard tokens and n-grams by their previous word and store them as rows of packed lists.

An n-gram, its context and all its backoff n-grams down to the bigram share the same previous word. Sharding on
that word co-locates a token with all of them in one shuffle, so long contexts need no separate table.

Within a task, each token or n-gram is one column of a matrix. The rows hold a tag (such as the document
or the count), the word, and the preceding words, nearest first.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from channelmill.llm.arrays import (
    lengths_to_offsets,
    owners,
    pack_lists,
    ranges,
    argsort_by_high_bits,
    find_run_offsets,
    unpack_lists,
)
from channelmill.llm.gram_tables import compute_ngram_keys, concat_matrices

_LIST_LENGTH = 1 << 14
_MIN_SHARDS_PER_PASS = 4
_SORT_KEY_BITS = 20
# 32-bit golden ratio constant. Multiplying by it distributes consecutive integers evenly.
_FIBONACCI_HASH_MULTIPLIER = 0x9E3779B9


def compute_context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return the context key of each matrix column."""
    keys = ngrams[-1]
    for words in ngrams[-2:1:-1]:
        keys = compute_ngram_keys(keys, words)
    return keys


def build_list_schema(fields: int) -> str:
    """Build the schema for rows of packed matrix columns. ``kind`` identifies the matrix within a shard."""
    return "shard int, kind int" + "".join(f", field{i} binary" for i in range(fields))


def _argsort_by_shard(shards: np.ndarray, *sort_by: np.ndarray) -> np.ndarray:
    """Return the indices that sort by shard, then by the low bits of ``sort_by``."""
    shift = 63 - int(shards.max(initial=0)).bit_length()
    keys = shards << shift
    bits_per_key = min(
        _SORT_KEY_BITS, (shift - len(shards).bit_length()) // max(len(sort_by), 1)
    )
    for values in sort_by:
        shift -= bits_per_key
        keys |= (values & ((1 << bits_per_key) - 1)) << shift
    return argsort_by_high_bits(keys)


def _build_sorted_batch(
    kind: int, shards: np.ndarray, matrix: Iterable[np.ndarray], fields: int = 0
) -> pa.RecordBatch:
    shards = shards.astype(np.int32)
    offsets = np.union1d(
        find_run_offsets(shards), np.arange(0, len(shards), _LIST_LENGTH)
    ).astype(np.int32)
    packed_lists = [pack_lists(values, offsets) for values in matrix]
    packed_lists += [pa.nulls(len(offsets) - 1, packed_lists[0].type)] * (
        fields - len(packed_lists)
    )
    field_columns = {f"field{i}": values for i, values in enumerate(packed_lists)}
    return pa.record_batch(
        {
            "shard": shards[offsets[:-1]],
            "kind": np.full(len(offsets) - 1, kind, np.int32),
            **field_columns,
        }
    )


def matrix_to_list_rows(
    kind: int,
    shards: np.ndarray,
    matrix: np.ndarray,
    *sort_by: np.ndarray,
    fields: int = 0,
) -> pa.RecordBatch:
    """Pack matrix columns by shard, padding with nulls up to ``fields``. ``sort_by`` only improves compression."""
    order = _argsort_by_shard(shards, *sort_by)
    return _build_sorted_batch(
        kind, shards.take(order), (values.take(order) for values in matrix), fields
    )


def list_rows_to_matrices(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Unpack list rows into (kind, matrix) pairs with about ``batch_size`` columns per matrix."""

    def unpack_runs() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            for start, end in pairwise(find_run_offsets(kinds)):
                packed_lists = batch[start:end].columns[2:]
                yield int(kinds[start]), np.vstack(
                    [
                        unpack_lists(column)[0]
                        for column in packed_lists
                        if not column.null_count
                    ]
                )

    for kind, run in groupby(unpack_runs(), itemgetter(0)):
        for matrix in concat_matrices(map(itemgetter(1), run), batch_size):
            yield kind, matrix


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitions n-grams into ``count`` shards by previous word. Hot words (ids from 1) are split into ``parts``.

    The word before the previous word selects the part, so a context of two or more words is never split.
    """

    count: int
    parts: np.ndarray

    def _spans(self, previous_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part_counts = np.concatenate([[1], self.parts, [1]])
        indices = np.minimum(previous_words.view(np.uint64), len(part_counts) - 1).view(
            np.int64
        )
        return (previous_words & 0xFFFFFFFF) + lengths_to_offsets(part_counts - 1).take(
            indices
        ), part_counts.take(indices)

    def of(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the shard of each matrix column. For bigrams, the current word selects the part."""
        starts, part_counts = self._spans(ngrams[2])
        slots = starts + (
            (
                ngrams[3 if len(ngrams) > 3 else 1] * _FIBONACCI_HASH_MULTIPLIER
                & 0xFFFFFFFF
            )
            * part_counts
            >> 32
        )
        return (
            slots - slots // self.count * self.count
        )  # Several times faster than the modulo operator.

    def rows(self, kind: int, ngrams: np.ndarray) -> pa.RecordBatch:
        """Pack the matrix columns into list rows by shard."""
        return matrix_to_list_rows(kind, self.of(ngrams), ngrams, *ngrams[2:4])

    def counted_rows(self, kind: int, tokens: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate n-grams and pack them by shard, with the count as the tag.

        Sorting by shard also groups equal n-grams. A few may remain non-adjacent and are emitted more than once.
        """
        shards = self.of(tokens)
        order = _argsort_by_shard(shards, *tokens[2:], tokens[1])
        ngrams = [words.take(order) for words in tokens[1:]]
        is_run_start = np.ones(len(order), bool)
        is_run_start[1:] = np.any([words[1:] != words[:-1] for words in ngrams], axis=0)
        run_starts = np.flatnonzero(is_run_start)
        counted_ngrams = np.diff(run_starts, append=len(order)), *(
            words.take(run_starts) for words in ngrams
        )
        return _build_sorted_batch(
            kind, shards.take(order.take(run_starts)), counted_ngrams
        )

    def rows_for_all_parts(
        self, kind: int, matrix: np.ndarray, pass_shards: range
    ) -> pa.RecordBatch:
        """Replicate each column to every shard in ``pass_shards`` that holds a part of the word in its first row."""
        starts, part_counts = self._spans(matrix[0])
        shards = ranges(starts, part_counts) % self.count
        selected = np.flatnonzero(shards % pass_shards.step == pass_shards.start)
        source_columns = owners(lengths_to_offsets(part_counts))[selected]
        return matrix_to_list_rows(
            kind, shards[selected], matrix.take(source_columns, axis=1), source_columns
        )

    def passes(self, max_passes: int) -> list[range]:
        """Split the shards evenly into passes, so only one pass's shuffle data needs to be on disk at a time."""
        num_passes = min(max_passes, math.ceil(self.count / _MIN_SHARDS_PER_PASS))
        return [range(start, self.count, num_passes) for start in range(num_passes)]
