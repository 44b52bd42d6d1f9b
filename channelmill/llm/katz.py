"""An n-gram language model with Katz backoff (Katz, 1987), trained and evaluated on partitioned tables.

Counts of up to five are discounted by Good-Turing. A context's leftover probability mass goes to its
unseen words, in proportion to their probability in the next shorter context; the backoff weight
normalizes each context to exactly one. The leftover unigram mass is the probability of an unknown
word. No n-gram is pruned. Scoring looks up every token in the highest order, and backs off to the
next lower order for unseen n-grams. Sums use fixed point, so they do not depend on summation order.

Shuffled tokens take many times the space of the compressed texts. Counting and scoring therefore
run in a fixed number of passes, each of which shuffles the tokens of a subset of the shards. The
texts are tokenized and encoded once up front, and each pass reads the encoded tokens.

The trigrams centered on a word contain both its successors and its predecessors. For order three and
up, bigrams and their backoff weights are therefore derived from the trigrams instead of counted and joined.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended to each text.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    find_run_offsets,
    slice_by_size,
    sum_by_key,
    rebatch_by_text_size,
    unpack_lists,
)
from channelmill.llm.documents import doc_key, sanitized_text
from channelmill.llm.gram_shards import (
    ShardPartitioner,
    compute_context_keys,
    list_rows_to_matrices,
    matrix_to_list_rows,
    build_list_schema,
)
from channelmill.llm.gram_tables import (
    COUNT_SUMMARY_SCHEMA,
    NGRAM_ROW_SCHEMA,
    COUNT_OF_COUNTS_COLUMNS,
    NgramLookup,
    LookupResult,
    NgramTable,
    summarize_counts,
    compute_ngram_keys,
    gram_matrices,
    build_ngram_rows,
    concat_matrices,
    matrices,
)
from channelmill.llm.words import Words
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import union_all
from channelmill.session import session_settings
from channelmill.sources.scratch import materialize

_COMPACT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_END = 0x2545F4914F6CDD1D
_PIECE_BYTES = 1 << 21
# An entry is broadcast if it reaches both this count and this fraction of all tokens, which bounds the broadcast size.
_FREQUENT_COUNT = 32
_FREQUENT_SHARE = 2.0**-21
# Fixed-point scale factors for logarithms and probabilities.
_LOG_UNIT = 2.0**32
_MASS_UNIT = 2.0**62
# Approximate number of training tokens per shard, and approximate maximum bytes of text scored per task.
_SHARD_TOKENS = 1 << 20
_TASK_BYTES = 1 << 24
_TOKENS_AT_ONCE = 1 << 19
_PIECE_TOKENS = 1 << 15
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# Scoring passes per word of context. Counting takes one pass per word of context.
_SCORING_PASSES = 4
# Values of the ``kind`` column for a shard's input rows, then its output rows. N-gram rows use their order as the kind.
_TOKENS, _WORD_CONTEXTS = 0, 1
_SUMS, _UNSEEN = 0, 1
_FIGURES = ("score", "n_tokens", "n_unknown", "log_counts")

_TokenFilter = Callable[[Sequence[np.ndarray]], np.ndarray]


def good_turing_discounts(grams_by_count: Mapping[int, int]) -> list[float]:
    """Return the discount for each count from 0 up, given the counts of counts. The last applies to all higher counts.

    If the counts of counts are too irregular to give a factor between 0 and 1, as in a tiny or
    heavily duplicated corpus, fall back to an absolute discount of 0.5.
    """
    max_count = max(COUNT_OF_COUNTS_COLUMNS) - 1
    freqs = [grams_by_count.get(count, 0) for count in range(max_count + 2)]
    correction = (max_count + 1) * freqs[max_count + 1] / freqs[1] if freqs[1] else 1.0
    factors = []
    for count in range(1, max_count + 1):
        turing_ratio = (
            (count + 1) * freqs[count + 1] / (count * freqs[count])
            if freqs[count]
            else 0.0
        )
        factor = (
            (turing_ratio - correction) / (1 - correction) if correction < 1 else 0.0
        )
        factors.append(factor if 0 < factor < 1 else 1 - 0.5 / count)
    return [0.0, *factors, 1.0]


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts and the token count of each text."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes.view(np.int64), words.bounds[1:], _END),
        words.counts + 1,
    )


class _VocabularyEncoder:
    """Encodes frequent words as 1-based ranks to keep shuffles and tables small. Other words keep their hash."""

    def __init__(self, vocabulary: Broadcast):
        self._frequent = pd.Index(vocabulary.value)

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        return self._frequent.get_indexer(hashes) + 1

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.ranks(hashes)
        return np.where(ranks > 0, ranks, hashes)


def _encode_texts(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Encode each text as its token ``ranks``, plus the hashes of its ``rare`` tokens, which have rank 0."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _VocabularyEncoder(vocabulary)
        for batch in rebatch_by_text_size(batches):
            hashes, lengths = _hash_tokens(batch["text"])
            ranks = encoder.ranks(hashes).astype(np.int32)
            offsets = lengths_to_offsets(lengths)
            rare_indices = np.flatnonzero(ranks == 0)
            packed = pack_lists(ranks, offsets), pack_lists(
                hashes[rare_indices], rare_indices.searchsorted(offsets)
            )
            yield pa.record_batch(
                [batch["doc_key"], *packed], ["doc_key", "ranks", "rare"]
            )

    return texts.mapInArrow(encode, "doc_key long, ranks binary, rare binary")


def _iter_token_arrays(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[list[np.ndarray]]:
    """Yield per-token arrays from encoded texts: the document key, the word, and its context words, nearest first."""
    for batch in batches:
        (ranks, offsets), (rare, rare_offsets) = unpack_lists(
            batch["ranks"], np.int32
        ), unpack_lists(batch["rare"])
        doc_keys = batch["doc_key"].to_numpy()
        lengths = np.diff(offsets)
        for chunk in slice_by_size(lengths, _PIECE_TOKENS):
            chunk_ranks = ranks[offsets[chunk.start] : offsets[chunk.stop]]
            words = chunk_ranks.astype(np.int64)
            words[np.flatnonzero(chunk_ranks == 0)] = rare[
                rare_offsets[chunk.start] : rare_offsets[chunk.stop]
            ]
            arrays = [np.repeat(doc_keys[chunk], lengths[chunk]), words]
            for _ in range(1, order):
                arrays.append(np.concatenate([words[-1:], arrays[-1][:-1]]))
                arrays[-1][offsets[chunk] - offsets[chunk.start]] = words[
                    -1
                ]  # Left-pad each text with the end token.
            yield arrays


def _tokens(
    batches: Iterator[pa.RecordBatch], order: int, token_filter: _TokenFilter
) -> Iterator[np.ndarray]:
    """Apply ``token_filter`` to ``_iter_token_arrays`` and return matrices with one column per token."""

    def apply_filter(rows: list[np.ndarray]) -> np.ndarray:
        indices = np.flatnonzero(token_filter(rows))
        return np.vstack([row.take(indices) for row in rows])

    return concat_matrices(
        map(apply_filter, _iter_token_arrays(batches, order)), _TOKENS_AT_ONCE
    )


def _make_shard_filter(partitioner: ShardPartitioner, share: range) -> _TokenFilter:
    shard_mask = np.isin(np.arange(partitioner.count), share)
    return lambda tokens: shard_mask.take(partitioner.of(tokens))


def _is_top_word(codes: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the codes that belong to the ``count`` most frequent words."""
    return (codes >= 1) & (codes <= count)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key(), sanitized_text().alias("text"))


def _sum_by_tag(tags: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Return a matrix with the tag and value sums of each run of equal tags. Values are rounded before summing."""
    starts = find_run_offsets(tags)[:-1]
    return np.vstack(
        [
            tags[starts],
            *(
                np.add.reduceat(np.rint(array).astype(np.int64), starts)
                for array in values
            ),
        ]
    )


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _to_fixed_point_mass(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(probabilities * _MASS_UNIT).astype(np.int64)


class ShardedNgramTable(NamedTuple):
    """The per-shard list rows and the discounts for one n-gram order, in a model of order three or higher.

    The lists hold the counts. For bigrams, they hold the unigram mass of the rare words seen after each word.
    """

    grams: DataFrame
    discounts: Sequence[float]


class _UnigramStats(NamedTuple):
    """The number of ranked words, plus the discounts and total that convert a word count to a probability."""

    ranked: int
    discounts: Sequence[float]
    total: int

    def masses(self, counts: np.ndarray) -> np.ndarray:
        return _to_fixed_point_mass(
            counts * np.take(self.discounts, counts, mode="clip") / self.total
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: the frequent word hashes, one table per order from unigrams up, and the shard partitioner.

    Each shard aggregates its bigrams from its trigrams. ``sent_bigrams`` holds those that cannot be derived this way.
    ``rank_masses`` holds the unigram mass of each rank, zero-padded at both ends, for the bigram backoff weights.
    """

    vocabulary: Broadcast
    tables: list[NgramTable | ShardedNgramTable]
    shards: ShardPartitioner
    sent_bigrams: DataFrame | None = None
    rank_masses: Broadcast | None = None


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 8 * _PIECE_BYTES):
            hashes = np.sort(
                np.concatenate(
                    [
                        _hash_tokens(part["text"])[0]
                        for part in rebatch_by_text_size([batch])
                    ]
                )
            )
            run_offsets = find_run_offsets(hashes)
            yield pa.record_batch(
                {"word": hashes[run_offsets[:-1]], "count": np.diff(run_offsets)}
            )

    return (
        texts.mapInArrow(count_partition, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_unigram_rows(word_counts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _VocabularyEncoder(vocabulary)
        for hashes, counts in matrices(batches):
            yield build_ngram_rows(
                np.vstack(
                    [
                        encoder.codes(hashes),
                        np.zeros((2, len(counts)), np.int64),
                        counts,
                    ]
                )
            )

    return word_counts.mapInArrow(encode, NGRAM_ROW_SCHEMA)


def _sum_ngram_counts(ngrams: np.ndarray) -> np.ndarray:
    indices, counts = sum_by_key(
        compute_ngram_keys(compute_context_keys(ngrams), ngrams[1]), ngrams[0]
    )
    ngrams = ngrams.take(indices, axis=1)
    ngrams[0] = counts
    return ngrams


def _count_ngrams_in_pass(
    texts: DataFrame,
    order: int,
    token_filter: _TokenFilter,
    partitioner: ShardPartitioner,
    share: range,
    rows: Callable[[np.ndarray], list[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Count the filtered n-grams with map-side aggregation, and materialize the output of ``rows`` for each shard."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches, order, token_filter):
            yield partitioner.counted_rows(order, tokens)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = None
        for _, partial_counts in list_rows_to_matrices(batches, 2 * _SHARD_TOKENS):
            ngrams = _sum_ngram_counts(
                partial_counts
                if ngrams is None
                else np.hstack([ngrams, partial_counts])
            )
        if ngrams is not None:
            yield from rows(ngrams)

    counts = texts.mapInArrow(
        pre_aggregate, build_list_schema(order + 1)
    ).repartitionById(len(share), _shard_index_in_pass(share))
    with session_settings(texts.sparkSession, _SMALL_BATCHES):
        return materialize(counts.mapInArrow(merge_counts, schema), **_COMPACT)


def _count_bigrams(
    texts: DataFrame, partitioner: ShardPartitioner, token_filter: _TokenFilter
) -> DataFrame:
    """Count the bigrams in encoded texts that match ``token_filter``, and materialize them as ``NGRAM_ROW_SCHEMA``."""

    def build_rows(bigrams: np.ndarray) -> list[pa.RecordBatch]:
        counts, words, prev_words = bigrams
        return [
            build_ngram_rows(
                np.vstack([words, np.zeros_like(words), prev_words, counts])
            )
        ]

    return _count_ngrams_in_pass(
        texts,
        2,
        token_filter,
        partitioner,
        range(partitioner.count),
        build_rows,
        NGRAM_ROW_SCHEMA,
    )


def _count_unsplit_bigrams(trigrams: np.ndarray, num_split_words: int) -> np.ndarray:
    """Count a shard's bigrams whose previous word is not among the ``num_split_words`` most frequent words."""
    return _sum_ngram_counts(
        trigrams[:3].compress(~_is_top_word(trigrams[2], num_split_words), axis=1)
    )


def _build_bigram_summary_row(
    trigrams: np.ndarray, num_split_words: int, unigrams: _UnigramStats
) -> dict[str, pa.Array | np.ndarray]:
    """Summarize a shard's bigram counts, and sum the unigram ``masses`` of its rare words by the word ``before`` them.

    A rare word is never split across shards and is never the end token, so it is always mid-trigram in its own shard.
    """
    counts, _, words, prev_words = trigrams.compress(
        ~_is_top_word(trigrams[2], unigrams.ranked), axis=1
    )
    counts, words, prev_words = _sum_ngram_counts(
        np.vstack([counts, words, prev_words])
    )
    word_ids, unique_words = pd.factorize(words)
    indices, masses = sum_by_key(
        prev_words,
        unigrams.masses(_scatter_add(word_ids, counts, len(unique_words)))[word_ids],
    )
    counts = _count_unsplit_bigrams(trigrams, num_split_words)[0]
    offsets = lengths_to_offsets([len(masses)])
    summary = summarize_counts(counts, lengths_to_offsets([len(counts)]))
    return {
        **summary,
        "before": pack_lists(prev_words[indices], offsets),
        "masses": pack_lists(masses, offsets),
    }


def _count_ngrams(
    texts: DataFrame,
    order: int,
    partitioner: ShardPartitioner,
    num_passes: int,
    unigrams: _UnigramStats,
) -> DataFrame:
    """Materialize the counts for an order above two. Trigram shards add ``_build_bigram_summary_row`` as kind 2.

    The ``share`` column identifies which of the ``num_passes`` scoring passes needs a row, so the others skip its file.
    """

    def build_rows(ngrams: np.ndarray) -> list[pa.RecordBatch]:
        shard = int(partitioner.of(ngrams[:, :1])[0])
        packed = matrix_to_list_rows(
            order, np.full(ngrams.shape[1], shard), ngrams, *ngrams[2:4]
        )
        table = pa.table(
            dict(zip(packed.column_names, packed.columns))
            | summarize_counts(*unpack_lists(packed["field0"]))
        )
        if order == 3:
            row = {
                "shard": np.int32([shard]),
                "kind": np.int32([2]),
                **_build_bigram_summary_row(ngrams, len(partitioner.parts), unigrams),
            }
            table = pa.concat_tables([table, pa.table(row)], promote_options="default")
        return table.append_column(
            "share", [np.full(len(table), shard % num_passes, np.int32)]
        ).to_batches()

    extra_fields = "before binary, masses binary, " if order == 3 else ""
    schema = f"{build_list_schema(order + 1)}, {COUNT_SUMMARY_SCHEMA}, {extra_fields}share int"
    return union_all(
        _count_ngrams_in_pass(
            texts,
            order,
            _make_shard_filter(partitioner, share),
            partitioner,
            share,
            build_rows,
            schema,
        )
        for share in partitioner.passes(order - 1)
    )


def _derive_bigram_table(
    summary_rows: DataFrame,
    split_bigrams: DataFrame,
    partitioner: ShardPartitioner,
    num_passes: int,
) -> ShardedNgramTable:
    """Build the bigram table from the per-shard summary rows and the separately counted bigrams of split words."""

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (prev_words, masses) in list_rows_to_matrices(batches, _TOKENS_AT_ONCE):
            indices, masses = sum_by_key(prev_words, masses)
            yield partitioner.rows_for_all_parts(
                _WORD_CONTEXTS,
                np.vstack([prev_words[indices], masses]),
                range(partitioner.count),
            )

    mass_rows = summary_rows.select("shard", "kind", "before", "masses").mapInArrow(
        route_to_shards, build_list_schema(2)
    )
    materialized = materialize(
        mass_rows.withColumn("share", F.col("shard") % num_passes), **_COMPACT
    )
    return ShardedNgramTable(
        materialized,
        _discounts(summary_rows.unionByName(split_bigrams, allowMissingColumns=True)),
    )


def _plan_scoring_passes(partitioner: ShardPartitioner, order: int) -> list[range]:
    return partitioner.passes(_SCORING_PASSES * (order - 1))


def _shard_index_in_pass(share: range) -> Column:
    return (F.col("shard") / share.step).cast("int")


def _discounts(ngrams: DataFrame) -> list[float]:
    counts_of_counts = ngrams.agg(
        *(zero_if_null(F.sum(name)) for name in COUNT_OF_COUNTS_COLUMNS.values())
    ).first()
    return good_turing_discounts(dict(zip(COUNT_OF_COUNTS_COLUMNS, counts_of_counts)))


def _contexts(
    ngrams: DataFrame, discounts: list[float], lower_order: NgramTable | None
) -> DataFrame:
    """Compute each context's ``total`` and ``backoff``: its leftover mass over its unseen words' lower-order mass.

    If all of a context's counts are too high to be discounted, a pseudocount of one provides the leftover mass.
    """
    leftover = sum(
        F.sum(name) * (count * (1 - discounts[count]))
        for count, name in COUNT_OF_COUNTS_COLUMNS.items()
    )
    contexts = ngrams.groupBy("context").agg(
        F.sum("seen").alias("seen"), leftover.alias("freed")
    )
    unseen_mass = F.lit(1.0)
    if lower_order:

        def sum_seen_mass(queries: np.ndarray, result: LookupResult) -> np.ndarray:
            return _sum_by_tag(queries[0], result.probability * _MASS_UNIT)

        suffixes = ngrams.select("context", "words", "shorter")
        masses = lower_order.answer(
            suffixes, gram_matrices, sum_seen_mass, ["context", "mass"]
        )
        contexts = contexts.join(
            masses.groupBy("context").agg(F.sum("mass").alias("mass")), "context"
        )
        unseen_mass = (int(_MASS_UNIT) - F.col("mass")) / _MASS_UNIT
    pseudocount = (F.col("freed") == 0).cast("long")
    total = F.col("seen") + pseudocount
    backoff = (F.col("freed") + pseudocount) / total / unseen_mass
    return contexts.select("context", total.alias("total"), backoff.alias("backoff"))


def _table(
    ngrams: DataFrame, lower_order: NgramTable | None, min_broadcast_count: int
) -> NgramTable:
    discounts = _discounts(ngrams)
    return NgramTable(
        ngrams,
        materialize(_contexts(ngrams, discounts, lower_order), **_COMPACT),
        discounts,
        min_broadcast_count,
    )


def _limit_bigram_replication(
    partitioner: ShardPartitioner, word_counts: np.ndarray, bigrams: DataFrame
) -> ShardPartitioner:
    """Cap each split word's parts so that its bigrams, replicated to every part, do not outnumber its occurrences."""
    sizes = (
        bigrams.where(F.col("context").between(1, len(word_counts)))
        .groupBy("context")
        .agg(F.sum(F.size("words")))
    )
    num_successors = np.array([size for _, size in sorted(sizes.collect())], np.int64)
    return ShardPartitioner(
        partitioner.count, np.minimum(partitioner.parts, word_counts // num_successors)
    )


def _add_higher_orders(
    model: KatzModel, rank_counts: np.ndarray, texts: DataFrame, order: int
) -> KatzModel:
    """Extend a unigram model to order three or higher, given the word count at each rank and the encoded ``texts``."""
    unigram_table = model.tables[0]
    parts = model.shards.parts
    unigrams = _UnigramStats(
        len(rank_counts),
        unigram_table.discounts,
        unigram_table.contexts.agg(F.sum("total")).first()[0] or 1,
    )
    split_bigrams = _count_bigrams(
        texts,
        ShardPartitioner(int(parts.sum()) or 1, parts),
        lambda rows: _is_top_word(rows[2], len(parts)),
    )
    partitioner = _limit_bigram_replication(
        model.shards, rank_counts[: len(parts)], split_bigrams
    )
    tables = [unigram_table]
    num_passes = len(_plan_scoring_passes(partitioner, order))
    for n in range(3, order + 1):
        ngrams = _count_ngrams(texts, n, partitioner, num_passes, unigrams)
        if n == 3:
            tables.append(
                _derive_bigram_table(
                    ngrams.where("kind = 2"), split_bigrams, partitioner, num_passes
                )
            )
            ngrams = ngrams.where("kind = 3").drop("before", "masses")
        tables.append(ShardedNgramTable(ngrams, _discounts(ngrams)))
    masses = texts.sparkSession.sparkContext.broadcast(
        np.pad(unigrams.masses(rank_counts), 1)
    )
    return KatzModel(
        model.vocabulary,
        tables,
        partitioner,
        split_bigrams.select("context", "words", "counts"),
        masses,
    )


def fit_katz(docs: DataFrame, order: int = 2) -> KatzModel:
    """Fit a Katz model by counting all n-grams up to ``order``. The tables are written to the shared directory.

    Every row is counted, including duplicates. A null text is treated as empty, which yields a single end token.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    texts = _select_texts(docs)
    with Workspace(spark) as workspace:
        word_counts = workspace.materialize(_count_words(texts))
        num_tokens = word_counts.agg(zero_if_null(F.sum("count"))).first()[0]
        min_broadcast_count = max(
            _FREQUENT_COUNT, math.ceil(num_tokens * _FREQUENT_SHARE)
        )
        frequent_words = word_counts.where(
            (F.col("count") >= min_broadcast_count) | (F.col("word") == _END)
        ).toArrow()
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        vocabulary = spark.sparkContext.broadcast(frequent_words["word"].to_numpy())

        rank_counts = frequent_words["count"].to_numpy()
        split_word_counts = rank_counts[rank_counts > _SHARD_TOKENS]
        partitioner = ShardPartitioner(
            num_tokens // _SHARD_TOKENS + 1, split_word_counts // _SHARD_TOKENS + 1
        )

        tables = [
            _table(
                materialize(_build_unigram_rows(word_counts, vocabulary), **_COMPACT),
                None,
                min_broadcast_count,
            )
        ]
        workspace.release(word_counts)
        if order == 1:
            return KatzModel(vocabulary, tables, partitioner)

        encoded = workspace.materialize(_encode_texts(texts, vocabulary), **_COMPACT)
        if order > 2:
            return _add_higher_orders(
                KatzModel(vocabulary, tables, partitioner), rank_counts, encoded, order
            )
        bigrams = _count_bigrams(
            encoded,
            partitioner,
            _make_shard_filter(partitioner, range(partitioner.count)),
        )
        tables.append(_table(bigrams, tables[0], min_broadcast_count))
        return KatzModel(
            vocabulary,
            tables,
            partitioner,
            bigrams.select("context", "words", "counts"),
        )


def _to_fixed_point_log(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) * _LOG_UNIT).astype(np.int64)


def _compute_log_factors(result: LookupResult) -> np.ndarray:
    """Return the log probability of each seen n-gram and the log backoff weight of each unseen one."""
    return _to_fixed_point_log(
        np.where(result.count > 0, result.probability, result.backoff)
    )


def _compute_metrics(
    scores: np.ndarray, counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return one row per metric in ``_FIGURES``, given the tokens' scores and unigram counts."""
    return np.vstack(
        [
            scores,
            np.ones_like(counts),
            counts == 0,
            _to_fixed_point_log(counts + smoothing),
        ]
    )


def _weights(
    context_ids: np.ndarray,
    counts: np.ndarray,
    seen_mass: np.ndarray,
    discounts: Sequence[float],
) -> list[np.ndarray]:
    """Compute totals and backoff weights as in ``_contexts``, given each n-gram's context and the seen masses."""
    leftover = sum(
        np.bincount(context_ids.compress(counts == count), minlength=len(seen_mass))
        * (count * (1 - discounts[count]))
        for count in COUNT_OF_COUNTS_COLUMNS
    )
    pseudocount = leftover == 0
    total = _scatter_add(context_ids, counts, len(seen_mass)) + pseudocount
    return [
        total,
        (leftover + pseudocount) / total / ((int(_MASS_UNIT) - seen_mass) / _MASS_UNIT),
    ]


def _build_ngram_lookup(
    ngrams: np.ndarray, discounts: Sequence[float], lower_order: NgramLookup
) -> NgramLookup:
    """Build a lookup with context totals and backoff weights. ``ngrams`` must hold every n-gram of its contexts."""
    counts = ngrams[0]
    words = ngrams[1]
    keys = compute_context_keys(ngrams)
    backoff_keys = compute_context_keys(ngrams[:-1])
    context_ids, contexts = pd.factorize(keys)
    lower_order_probs = lower_order.describe(
        backoff_keys, lower_order.counts(backoff_keys, words)
    ).probability
    seen_mass = _scatter_add(
        context_ids, _to_fixed_point_mass(lower_order_probs), len(contexts)
    )
    return NgramLookup(
        [keys, words, counts],
        [contexts, *_weights(context_ids, counts, seen_mass, discounts)],
        discounts,
    )


class _ModelShard:
    """In-memory lookups from bigrams up for a subset of previous words. The top ``num_split_words`` may span shards."""

    def __init__(
        self,
        buffers: dict[int, list[np.ndarray]],
        discounts: list[Sequence[float]],
        num_split_words: int,
        masses: Broadcast | None,
    ):
        def pop_matrix(kind: int, num_fields: int) -> np.ndarray:
            return np.hstack(
                [np.empty((num_fields, 0), np.int64), *buffers.pop(kind, [])]
            )

        bigrams = pop_matrix(2, 3)
        higher_orders = {n: pop_matrix(n, n + 1) for n in range(3, len(discounts) + 1)}
        if higher_orders:
            bigrams = np.hstack(
                [
                    bigrams,
                    _count_unsplit_bigrams(higher_orders[3], num_split_words)[::-1],
                ]
            )
        context_ids, prev_words = pd.factorize(bigrams[0])
        self._previous = pd.Index(prev_words)
        self._uses = _scatter_add(context_ids, bigrams[2], len(prev_words) + 1)
        if higher_orders:
            rare_contexts, rare_masses = pop_matrix(_WORD_CONTEXTS, 2)
            seen_mass = _scatter_add(
                context_ids, masses.value.take(bigrams[1], mode="clip"), len(prev_words)
            )
            np.add.at(seen_mass, self._previous.get_indexer(rare_contexts), rare_masses)
            contexts = [
                prev_words,
                *_weights(context_ids, bigrams[2], seen_mass, discounts[1]),
            ]
        else:
            contexts = pop_matrix(_WORD_CONTEXTS, 3)
        self._orders = {2: NgramLookup(bigrams, contexts, discounts[1])}
        for n in range(3, len(discounts) + 1):
            self._orders[n] = _build_ngram_lookup(
                higher_orders.pop(n), discounts[n - 1], self._orders[n - 1]
            )

    def score(
        self, tokens: np.ndarray, smoothing: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-document sums of ``_FIGURES``, and the (document, word) pairs that back off to unigrams.

        A text's previous words are a permutation of its tokens, so their counts serve as its unigram counts.
        """
        scores = np.zeros_like(tokens[0])
        unseen = np.arange(tokens.shape[1])
        for n, lookup in reversed(self._orders.items()):
            queries = tokens[: n + 1].take(unseen, axis=1)
            contexts = compute_context_keys(queries)
            result = lookup.describe(contexts, lookup.counts(contexts, queries[1]))
            scores[unseen] += _compute_log_factors(result)
            unseen = unseen[result.count == 0]
        counts = self._uses[self._previous.get_indexer(tokens[2])]
        doc_indices, doc_keys = pd.factorize(tokens[0])
        sums = (
            _scatter_add(doc_indices, metric, len(doc_keys))
            for metric in _compute_metrics(scores, counts, smoothing)
        )
        return np.vstack([doc_keys, *sums]), tokens[:2].take(unseen, axis=1)


def _get_model_rows(model: KatzModel, share: range) -> DataFrame:
    """Return the model rows, from bigrams up, needed by the shards in ``share``."""
    partitioner = model.shards

    def route_to_shards(
        kind: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        return (
            partitioner.rows_for_all_parts(kind, matrix, share) for matrix in chunks
        )

    rows = model.sent_bigrams.mapInArrow(
        lambda batches: route_to_shards(2, gram_matrices(batches)), build_list_schema(3)
    )
    for table in model.tables[1:]:
        if isinstance(table, NgramTable):
            table_rows = table.contexts.mapInArrow(
                lambda batches: route_to_shards(_WORD_CONTEXTS, matrices(batches)),
                build_list_schema(3),
            )
        else:
            table_rows = table.grams.where(F.col("share") == share.start).drop(
                "share", "seen", *COUNT_OF_COUNTS_COLUMNS.values()
            )
        rows = rows.unionByName(table_rows, allowMissingColumns=True)
    return rows


def _sum_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for kind, matrix in list_rows_to_matrices(batches, _TOKENS_AT_ONCE):
        if kind == _SUMS:
            indices, sums = sum_by_key(matrix[0], matrix[1:].astype(np.float64))
            columns = [matrix[0, indices], pa.nulls(len(indices), pa.int64()), *sums]
        else:
            columns = [
                *matrix.take(np.argsort(matrix[0]), axis=1),
                *np.zeros((len(_FIGURES), matrix.shape[1])),
            ]
        yield pa.record_batch(columns, ["doc_key", "word", *_FIGURES])


def _score_share(
    texts: DataFrame,
    model: KatzModel,
    share: range,
    tasks: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Score the shards in ``share``. Return sums of ``_FIGURES`` by ``doc_key``, and each ``word`` with no bigram match.

    ``texts`` must be encoded. Each shard is replicated to its number of ``tasks``, which split its tokens between them.
    """
    partitioner = model.shards
    order = len(model.tables)
    masses = model.rank_masses
    discounts = [table.discounts for table in model.tables]
    task_offsets = lengths_to_offsets(tasks[share]).tolist()
    num_partitions = math.ceil(task_offsets[-1] / 2)
    num_fields = 1 + len(_FIGURES)

    def route_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches, order, _make_shard_filter(partitioner, share)):
            yield partitioner.rows(_TOKENS, tokens)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, shard = defaultdict(list), None
        for kind, matrix in list_rows_to_matrices(batches, _TOKENS_AT_ONCE):
            if kind != _TOKENS:
                buffers[kind].append(matrix)
                continue
            shard = shard or _ModelShard(
                buffers, discounts, len(partitioner.parts), masses
            )
            for result_kind, results in zip(
                (_SUMS, _UNSEEN), shard.score(matrix, smoothing)
            ):
                yield matrix_to_list_rows(
                    result_kind,
                    results[0] % num_partitions,
                    results,
                    results[-1],
                    fields=num_fields,
                )

    offsets_col = F.lit(task_offsets)
    start = offsets_col[_shard_index_in_pass(share)]
    end = offsets_col[_shard_index_in_pass(share) + 1]
    model_rows = _get_model_rows(model, share).withColumn(
        "task", F.explode(F.sequence(start, end - 1))
    )
    token_rows = texts.mapInArrow(route_tokens, build_list_schema(order + 1))
    token_rows = token_rows.withColumn(
        "task", start + F.pmod(F.hash("field0"), end - start)
    )
    combined = (
        model_rows.unionByName(token_rows, allowMissingColumns=True)
        .repartitionById(task_offsets[-1], "task")
        .drop("task")
    )
    results = combined.sortWithinPartitions(F.desc("kind")).mapInArrow(
        score_partition, build_list_schema(num_fields)
    )
    results = results.repartitionById(num_partitions, "shard").sortWithinPartitions(
        "kind"
    )
    return results.mapInArrow(
        _sum_by_document,
        "doc_key long, word long" + "".join(f", {n} double" for n in _FIGURES),
    )


def _compute_tasks_per_shard(model: KatzModel, text_bytes: int) -> np.ndarray:
    """Return each shard's task count: above one for skewed contexts, or for inputs far larger than the training set."""
    shard_weights = np.ones(model.shards.count)
    if len(model.tables) > 2:
        for shard, num_tokens in (
            model.tables[-1].grams.groupBy("shard").sum("seen").collect()
        ):
            shard_weights[shard] = num_tokens
    return (shard_weights / shard_weights.sum() * text_bytes // _TASK_BYTES).astype(
        np.int64
    ) + 1


def _compute_partial_sums(
    texts: DataFrame,
    text_bytes: int,
    model: KatzModel,
    smoothing: float,
    workspace: Workspace,
) -> DataFrame:
    """Return partial sums of ``_FIGURES`` for each ``doc_key``. Logarithms are in fixed point."""
    encoded = _encode_texts(texts, model.vocabulary)
    unigrams = model.tables[0]

    def build_unigram_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return (
            np.pad(tokens, ((0, 1), (0, 0)))
            for tokens in _iter_token_arrays(batches, 1)
        )

    def sum_metrics(queries: np.ndarray, result: LookupResult) -> np.ndarray:
        return _sum_by_tag(
            queries[0],
            *_compute_metrics(_compute_log_factors(result), result.count, smoothing),
        )

    def sum_scores(queries: np.ndarray, result: LookupResult) -> np.ndarray:
        return _sum_by_tag(queries[0], _compute_log_factors(result))

    if len(model.tables) == 1:
        return unigrams.answer(
            encoded, build_unigram_queries, sum_metrics, ["doc_key", *_FIGURES]
        )
    tasks = _compute_tasks_per_shard(model, text_bytes)
    passes = _plan_scoring_passes(model.shards, len(model.tables))
    with session_settings(texts.sparkSession, _SMALL_BATCHES):
        materialized = workspace.materialize(encoded, **_COMPACT)
        pass_results = (
            _score_share(materialized, model, share, tasks, smoothing)
            for share in passes
        )
        rows = union_all(
            workspace.materialize(pass_result, **_COMPACT)
            for pass_result in pass_results
        )
    workspace.release(materialized)
    unseen = rows.where("word IS NOT NULL").select(
        "doc_key", "word", F.lit(0).cast("long").alias("context")
    )
    unigram_scores = unigrams.answer(unseen, matrices, sum_scores, ["doc_key", "score"])
    return (
        rows.where("word IS NULL")
        .drop("word")
        .unionByName(unigram_scores, allowMissingColumns=True)
    )


def _total(name: str) -> Column:
    """Sum integers as doubles: exact up to 2 ** 53, and losing precision instead of overflowing beyond that."""
    return F.sum(F.col(name).cast("double")).alias(name)


def score_texts(docs: DataFrame, model: KatzModel, smoothing: float = 0.1) -> DataFrame:
    """Score each row's text under the model, and return its ``doc_id`` with the metrics.

    The metrics are ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under a baseline
    unigram model with additive ``smoothing``. A null text is scored as an empty text.
    Duplicate rows and rows with a null id each get a result. A model trained on no rows
    contains only the unknown word, and scores every text 0.
    """
    texts = _select_texts(docs)
    train_tokens, vocab_size = (
        model.tables[0]
        .grams.agg(zero_if_null(F.sum("seen")), zero_if_null(F.sum(F.size("words"))))
        .first()
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = docs.select(
            "doc_id", doc_key(), (F.octet_length(sanitized_text()) + 1).alias("bytes")
        )
        rows = workspace.materialize(doc_sizes)
        partial_sums = _compute_partial_sums(
            texts,
            rows.agg(zero_if_null(F.sum("bytes"))).first()[0],
            model,
            smoothing,
            workspace,
        )
        sums = partial_sums.groupBy("doc_key").agg(*map(_total, _FIGURES))
        sums = sums.join(
            rows.groupBy("doc_key").agg(F.count("*").alias("copies")), "doc_key"
        )
        score, num_tokens, num_unknown, log_counts = (
            F.col(name) / F.col("copies") for name in _FIGURES
        )
        return materialize(
            join_skewed(rows, sums, "doc_key").select(
                "doc_id",
                num_tokens.cast("long").alias("n_tokens"),
                (num_tokens - num_unknown).cast("long").alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (
                    log_counts / _LOG_UNIT
                    - num_tokens
                    * math.log10(train_tokens + smoothing * (vocab_size + 1))
                ).alias("base_score"),
                (score / _LOG_UNIT).alias("score"),
                F.pow(10.0, -score / _LOG_UNIT / num_tokens).alias("perplexity"),
            )
        )
