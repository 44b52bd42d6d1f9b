"""Partitioned n-gram tables for a backoff language model, with batched token lookups.

An n-gram is a ``context`` and a ``word``, both 64-bit integers. Queries are joined with the tables.
A bounded set of the most frequent n-grams is also broadcast and looked up map-side,
so hot n-grams are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.llm.arrays import sum_lists, mix64, find_run_offsets
from channelmill.operators.joins import join_skewed

# Maps each count needed for discounting to the column holding the number of n-grams with that count.
COUNT_OF_COUNTS_COLUMNS = {count: f"seen_{count}" for count in range(1, 7)}
COUNT_SUMMARY_SCHEMA = ", ".join(
    f"{name} long" for name in ("seen", *COUNT_OF_COUNTS_COLUMNS.values())
)
# Each row holds a subset of one context's words, their counts and the sum of those counts.
NGRAM_ROW_SCHEMA = f"context long, shorter long, words array<long>, counts array<long>, {COUNT_SUMMARY_SCHEMA}"

_NGRAMS_PER_ROW = 64
_CONTEXT_FIELDS = ("context", "total", "backoff")
_ROW_BATCH_SIZE = 1 << 18


def compute_ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return each n-gram's key, which also identifies it as a context. The empty context has key 0."""
    return mix64(contexts).view(np.int64) + words


def build_long_schema(names: Sequence[str]) -> str:
    """Build a DDL schema string with a ``long`` column for each name."""
    return ", ".join(f"{name} long" for name in names)


def as_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack 64-bit Arrow columns as the rows of an int64 matrix. Doubles are reinterpreted bit for bit."""
    return np.vstack([column.to_numpy().view(np.int64) for column in rows.columns])


def concat_matrices(
    chunks: Iterator[np.ndarray], batch_size: int = _ROW_BATCH_SIZE
) -> Iterator[np.ndarray]:
    """Concatenate matrices horizontally, flushing whenever the buffer reaches ``batch_size`` columns."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(buffered.shape[1] for buffered in buffer) >= batch_size:
            matrix, buffer = np.hstack(buffer), []
            yield matrix
    if buffer:
        yield np.hstack(buffer)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert record batches to matrices of bounded size."""
    return concat_matrices(map(as_matrix, batches))


def summarize_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_SUMMARY_SCHEMA`` columns for each list of counts."""
    count_of_counts = {
        name: np.diff(np.flatnonzero(counts == count).searchsorted(offsets))
        for count, name in COUNT_OF_COUNTS_COLUMNS.items()
    }
    return {"seen": sum_lists(counts, offsets), **count_of_counts}


def build_ngram_rows(ngrams: np.ndarray) -> pa.RecordBatch:
    """Convert a matrix of words, lower-order contexts, contexts and counts to ``NGRAM_ROW_SCHEMA`` rows."""
    words, lower_order_contexts, contexts, counts = ngrams.take(
        np.argsort(ngrams[2]), axis=1
    )
    offsets = np.union1d(
        find_run_offsets(contexts), np.arange(0, len(words), _NGRAMS_PER_ROW)
    ).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values) for values in (words, counts)
    )
    summary = summarize_counts(counts, offsets)
    columns = [
        contexts[offsets[:-1]],
        lower_order_contexts[offsets[:-1]],
        *list_arrays,
        *summary.values(),
    ]
    return pa.record_batch(columns, ["context", "shorter", "words", "counts", *summary])


def gram_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Flatten a projection of ``NGRAM_ROW_SCHEMA`` that includes ``words`` into matrices with one column per n-gram."""

    def flatten_batch(batch: pa.RecordBatch) -> np.ndarray:
        lengths = batch["words"].value_lengths().to_numpy()
        return np.vstack(
            [
                (
                    column.flatten()
                    if column.type.num_fields
                    else np.repeat(column, lengths)
                )
                for column in batch.columns
            ]
        )

    return concat_matrices(map(flatten_batch, batches))


class LookupResult(NamedTuple):
    """Per-query n-gram count and probability (0 if unseen) and context backoff weight (1 if unseen)."""

    count: np.ndarray
    probability: np.ndarray
    backoff: np.ndarray


class NgramLookup:
    """In-memory lookup for a subset of n-grams and contexts. Each value array ends with the default for unseen keys."""

    def __init__(
        self,
        ngrams: Sequence[np.ndarray],
        contexts: Sequence[np.ndarray],
        discounts: Sequence[float],
    ):
        self._grams = pd.Index(compute_ngram_keys(ngrams[0], ngrams[1]))
        self._contexts = pd.Index(contexts[0])
        self._counts = np.append(ngrams[2], 0)
        self._totals = np.append(contexts[1], 1)
        self._backoffs = np.append(contexts[2].view(np.float64), 1.0)
        self._discounts = np.array(discounts)

    def counts(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self._counts[
            self._grams.get_indexer(compute_ngram_keys(contexts, words))
        ]

    def describe(self, contexts: np.ndarray, counts: np.ndarray) -> LookupResult:
        context_idx = self._contexts.get_indexer(contexts)
        discounted = counts * self._discounts.take(counts, mode="clip")
        return LookupResult(
            counts, discounted / self._totals[context_idx], self._backoffs[context_idx]
        )


@dataclass(frozen=True)
class NgramTable:
    """A single n-gram order of the model, stored as two materialized tables.

    ``grams`` holds the n-gram counts as ``NGRAM_ROW_SCHEMA`` rows. ``contexts`` holds the ``total`` and
    ``backoff`` weight of each ``context``. An n-gram's probability is its count times the discount for that
    count, divided by its context's total. Entries seen at least ``frequent`` times are broadcast in ``head``.
    """

    grams: DataFrame
    contexts: DataFrame
    discounts: Sequence[float]
    frequent: int

    @cached_property
    def head(self) -> Broadcast:
        """Broadcast the frequent n-grams and contexts: at most ``N / (frequent - 1)`` of each for N training tokens."""
        candidates = self.grams.where(F.array_max("counts") >= self.frequent)
        candidates = candidates.select(
            "context", F.inline(F.arrays_zip("words", "counts"))
        )
        head_ngrams = candidates.where(F.col("counts") >= self.frequent)
        head_contexts = self.contexts.where(F.col("total") >= self.frequent).select(
            *_CONTEXT_FIELDS
        )
        head = as_matrix(head_ngrams.toArrow()), as_matrix(head_contexts.toArrow())
        return self.grams.sparkSession.sparkContext.broadcast(head)

    def answer(
        self,
        rows: DataFrame,
        build_queries: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
        build_results: Callable[[np.ndarray, LookupResult], np.ndarray],
        output_columns: Sequence[str],
        num_fields: int = 3,
    ) -> DataFrame:
        """Look up n-gram queries by joining them with the table.

        ``build_queries`` converts batches of ``rows`` to query matrices, with the word in the second row and
        the context in the last. ``build_results`` converts a batch of queries and their lookup results to a
        result matrix, emitted as the long-typed ``output_columns``. Each query has ``num_fields`` values.
        """
        head, discounts = self.head, self.discounts
        query_columns = [
            "tag",
            "word",
            *(f"shorter{i}" for i in range(num_fields - 3)),
            "context",
        ]

        def resolve_head_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = NgramLookup(*head.value, discounts)
            for queries in build_queries(batches):
                counts = lookup.counts(queries[-1], queries[1])
                head_queries = queries.compress(counts > 0, axis=1)
                results = build_results(
                    head_queries,
                    lookup.describe(head_queries[-1], counts.compress(counts > 0)),
                )
                yield pa.record_batch(list(results), list(output_columns))

        def select_tail_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = NgramLookup(*head.value, discounts)
            for queries in build_queries(batches):
                tail_queries = queries.compress(
                    lookup.counts(queries[-1], queries[1]) == 0, axis=1
                )
                yield pa.record_batch(list(tail_queries), query_columns)

        def resolve_tail_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for matrix in matrices(batches):
                queries, (counts, totals, backoffs) = np.split(
                    matrix.take(np.argsort(matrix[0]), axis=1), [num_fields]
                )
                discounted = counts * np.take(discounts, counts, mode="clip")
                results = build_results(
                    queries,
                    LookupResult(
                        counts, discounted / totals, backoffs.view(np.float64)
                    ),
                )
                yield pa.record_batch(list(results), list(output_columns))

        ngrams = self.grams.select(
            "context", F.inline(F.arrays_zip("words", "counts"))
        ).toDF("context", "word", "count")
        # Force a sort-merge join: compressed lists are much larger in memory than on disk, so auto-broadcast is unsafe.
        tail_ngrams = ngrams.where(F.col("count") < self.frequent).hint("merge")
        # Put word first in the join key: Spark's fast prefix sort uses only the first key, and all unigrams share a context.
        joined = join_skewed(
            rows.mapInArrow(select_tail_queries, build_long_schema(query_columns)),
            tail_ngrams,
            ["word", "context"],
            "left",
        )
        joined = join_skewed(joined, self.contexts, "context", "left").fillna(
            {"count": 0, "total": 1, "backoff": 1.0}
        )
        tail_results = joined.select(
            *query_columns, "count", "total", "backoff"
        ).mapInArrow(resolve_tail_queries, build_long_schema(output_columns))
        return rows.mapInArrow(
            resolve_head_queries, build_long_schema(output_columns)
        ).unionByName(tail_results)
