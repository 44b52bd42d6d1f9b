"""Test the partitioned Katz backoff model against a recursive reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from channelmill.llm import katz, queries, sql
from channelmill.llm.gram_shards import ShardPartitioner, list_rows_to_matrices
from channelmill.llm.gram_tables import gram_matrices
from channelmill.sources.scratch import materialize
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    split_words,
)

END, UNKNOWN = b" ", b"  "


def tokens_of(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)] + [END]


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = [defaultdict(Counter) for _ in range(order)]
        for history, word in (event for text in texts for event in self.events(text)):
            for context_size in range(order):
                self.followers[context_size][
                    history[max(len(history) - context_size, 0) :]
                ][word] += 1
        counts_of_counts = (
            Counter(
                count
                for word_counts in level.values()
                for count in word_counts.values()
            )
            for level in self.followers
        )
        self.discounts = list(map(katz.good_turing_discounts, counts_of_counts))
        self.distribution = cache(self.distribution)

    def events(self, text: str | None) -> list[tuple]:
        tokens = [END, *tokens_of(text)]
        return [
            (tuple(tokens[max(n - self.order + 1, 0) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def distribution(self, context_size: int, context: tuple) -> tuple[dict, float]:
        word_counts = self.followers[context_size][context]
        total = word_counts.total() + all(count > 5 for count in word_counts.values())
        probs = {
            word: count * self.discounts[context_size][min(count, 6)] / total
            for word, count in word_counts.items()
        }
        return probs, (1 - sum(probs.values())) / (
            1
            - sum(
                self.probability(context_size - 1, context, word)
                for word in word_counts
            )
        )

    def probability(self, context_size: int, history: tuple, word: bytes) -> float:
        if context_size < 0:
            return float(word not in self.followers[0][()])
        probs, backoff = self.distribution(
            context_size, history[max(len(history) - context_size, 0) :]
        )
        return probs.get(word) or backoff * self.probability(
            context_size - 1, history, word
        )

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(self.order - 1, *event))
            for event in self.events(text)
        )


def chained_text(seed: int) -> str:
    """Generate text with skewed word frequencies, where about half the words are determined by the previous word."""
    rng, word_ids = random.Random(seed), [1]
    for _ in range(rng.randint(0, 80)):
        word_ids.append(
            word_ids[-1] % 40 + 7 if rng.random() < 0.5 else int(rng.paretovariate(0.4))
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def test_good_turing_discounted_mass_equals_singleton_count():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = katz.good_turing_discounts(counts_of_counts)
    assert sum(
        count * num_ngrams * (1 - discounts[count])
        for count, num_ngrams in counts_of_counts.items()
    ) == pytest.approx(1000)
    assert katz.good_turing_discounts({2: 9})[:3] == [0, 0.5, 0.75]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_and_reference_probabilities_sum_to_one(spark, order):
    texts = list(map(chained_text, range(400)))
    reference = ReferenceKatzModel(texts[:300], order)
    model = katz.fit_katz(documents(spark, enumerate(texts[:300])), order)
    for history in [(END,), (b"w1", b"w8"), (b"w8", b"w1"), (UNKNOWN, b"w2")]:
        vocab = [UNKNOWN, *reference.followers[0][()]]
        assert sum(
            reference.probability(order - 1, history, word) for word in vocab
        ) == pytest.approx(1, abs=1e-12)

    scored = sorted(
        katz.score_texts(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference.score, texts)), abs=1e-6
    )
    assert sum(row.score for row in scored[300:]) > sum(
        row.base_score for row in scored[300:]
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_each_pass_shuffles_a_subset_of_tokens_without_changing_scores(
    spark, monkeypatch, order
):
    monkeypatch.setattr(katz, "_SHARD_TOKENS", 1000)
    monkeypatch.setattr(katz, "_TASK_BYTES", 8000)
    tokens_per_pass = []
    tasks_used = []
    original_score_share = katz._score_share

    def score_share_spy(texts, model, share, tasks, smoothing):
        df = materialize(original_score_share(texts, model, share, tasks, smoothing))
        tokens_per_pass.append(sum(row.n_tokens for row in df.collect()))
        tasks_used.extend(tasks[share])
        return df

    monkeypatch.setattr(katz, "_score_share", score_share_spy)
    texts = ["w1 w8 " * 700, *map(chained_text, range(300)), None, "new words only"]
    reference = ReferenceKatzModel(texts[:220], order)
    model = katz.fit_katz(documents(spark, enumerate(texts[:220])), order)
    scored = sorted(
        katz.score_texts(documents(spark, enumerate(texts)), model).collect()
    )

    tokenised_texts = list(map(tokens_of, texts))
    counts = reference.followers[0][()]
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    base_scores = [
        sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        for tokens in tokenised_texts
    ]
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference.score, texts)), abs=1e-6
    )
    assert [row.base_score for row in scored] == pytest.approx(base_scores, abs=1e-6)
    assert [row.n_known for row in scored] == [
        sum(token in counts for token in tokens) for tokens in tokenised_texts
    ]
    assert (
        sum(tokens_per_pass)
        == sum(map(len, tokenised_texts))
        > 2 * max(tokens_per_pass)
    )
    assert max(model.shards.parts) > 1 and (order == 2 or max(tasks_used) > 1)


def test_scoring_passes_do_not_rescan_input_or_send_all_bigrams(spark, monkeypatch):
    monkeypatch.setattr(katz, "_SHARD_TOKENS", 1000)
    texts = ["w1 w8 " * 1100, *map(chained_text, range(100))]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, enumerate(texts))
    docs = docs.mapInArrow(count_rows, docs.schema)
    model = katz.fit_katz(docs, 3)
    assert rows_read.value == 2 * len(texts)
    scored = sorted(katz.score_texts(docs, model).collect())
    assert (
        rows_read.value == 4 * len(texts)
        and len(katz._plan_scoring_passes(model.shards, 3)) > 1
    )
    assert {row.context for row in model.sent_bigrams.collect()} == {1, 2}
    assert [row.score for row in scored] == pytest.approx(
        list(map(ReferenceKatzModel(texts, 3).score, texts)), abs=1e-6
    )


def test_trigram_fit_stores_only_bigrams_of_split_words_and_uses_no_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(katz, "_SHARD_TOKENS", 1000)
    plans, contexts = [], set()

    def materialize_spy(df, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        materialized = materialize(df, **options)
        if "context" in materialized.columns:
            contexts.update(row.context for row in materialized.collect())
        return materialized

    monkeypatch.setattr(katz, "materialize", materialize_spy)
    texts = ["w1 w8 " * 1100, None, "", "alone", *map(chained_text, range(40))]
    model = katz.fit_katz(documents(spark, enumerate(texts[:25])), 3)
    assert contexts == {0, 1, 2} and not any("Join" in plan for plan in plans)
    scored = sorted(
        katz.score_texts(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(ReferenceKatzModel(texts[:25], 3).score, texts)), abs=1e-6
    )


def test_partial_aggregation_sums_frequent_ngrams_and_handles_sort_key_collisions():
    ngrams = [(1, 2, 3), (4, 2, 3), (5, 6, 7), (5 + 2**40, 6, 7)] * 50
    rows = ShardPartitioner(3, np.array([2, 2])).counted_rows(
        3, np.array([(0, *ngram) for ngram in ngrams]).T
    )
    ((_, matrix),) = list_rows_to_matrices([rows], 1000)
    ngram_counts = matrix.T.tolist()
    assert [50, 1, 2, 3] in ngram_counts and [50, 4, 2, 3] in ngram_counts
    assert Counter(
        tuple(ngram) for count, *ngram in ngram_counts for _ in range(count)
    ) == Counter(ngrams)


def test_rare_ngram_lookup_uses_a_spark_join(spark):
    table = katz.fit_katz(documents(spark, [(1, "a b a b c")])).tables[1]
    lookups = table.grams.select("counts", "words", "context")
    result = table.answer(
        lookups,
        gram_matrices,
        lambda matrix, matches: [matrix[0], matches.count],
        ["stored", "found"],
    )
    assert_same_rows(result, [(2, 2), *[(1, 1)] * 4])
    assert "Join" in result._jdf.queryExecution().optimizedPlan().toString()


def test_fits_and_scores_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    reference = ReferenceKatzModel([row[1] for row in EDGE_CASE_ROWS], 2)
    scored = katz.score_texts(docs, katz.fit_katz(docs)).selectExpr(
        "doc_id", "n_tokens", "n_known", "round(score, 3)"
    )
    expected = [
        (row[0], *[len(tokens_of(row[1]))] * 2, round(reference.score(row[1]), 3))
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(scored, expected)


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scored = katz.score_texts(
        documents(spark, [(1, "a b")]), katz.fit_katz(documents(spark, []))
    )
    assert_same_rows(scored.drop("base_score"), [(1, 3, 0, 0, 0.0, 1.0)])


def test_corpus_scores_use_a_trigram_model(spark, tmp_path):
    texts = list(map(chained_text, range(200)))
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    reference = ReferenceKatzModel(
        [text for n, text in enumerate(texts) if zlib.crc32(str(n).encode()) % 10], 3
    )
    scored = sorted(queries.language_model_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference.score, texts)), abs=1e-6
    )


def test_token_counts_and_base_scores_match_sql(spark, small_folder):
    scored = queries.language_model_scores(spark, small_folder)
    with connect_duckdb(small_folder) as connection:
        connection.register(
            "training", scored.filter("NOT held_out").select("doc_id").toArrow()
        )
        expected = connection.sql(sql.UNIGRAM_SCORES).fetchall()
    assert_same_rows(
        collect_rows(scored.drop("held_out", "score", "perplexity")), expected
    )
