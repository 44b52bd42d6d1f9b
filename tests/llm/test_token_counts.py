"""Tests for token length histograms against per-document counts from a second tokenizer library."""

import math
import os
from collections import Counter

import pytest

from channelmill.llm.token_counts import (
    Vocabulary,
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (9, "<|endoftext|>"),
    *((10 + n, generate_text(n % 90, n % 90)) for n in range(120)),
]


def vocabulary(spark, filename: str) -> Vocabulary:
    return Vocabulary.read(spark, os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def lengths(spark):
    count_tokens = vocabulary(spark, "byte_bpe_50k.json").counter()
    return sorted(count_tokens(row[1] or "") for row in ROWS)


@pytest.fixture(scope="module")
def histogram(spark):
    return compute_length_histogram(
        with_conflicting_columns(documents(spark, ROWS)), Vocabulary.read(spark)
    )


def test_histogram_matches_reference_counts(histogram, lengths):
    expected = []
    for length, count in Counter(lengths).items():
        longer = [other for other in lengths if other > length]
        cumulative_fraction = 1 - len(longer) / len(lengths)
        truncated_total = sum(min(other, length) for other in lengths)
        expected.append(
            (
                length,
                count,
                len(longer),
                sum(longer),
                cumulative_fraction,
                truncated_total,
                len(lengths),
                sum(lengths),
            )
        )
    assert_same_rows(histogram, expected)


def test_truncation_totals_and_quantiles_match_reference(histogram, lengths):
    limits = [0, 1, 77, 2048, 10**10]
    probabilities = [0.01, 0.5, 0.9, 1.0]
    expected_totals = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert_same_rows(compute_truncation_totals(histogram, limits), expected_totals)
    expected_quantiles = [
        (p, lengths[math.ceil(p * len(lengths)) - 1]) for p in probabilities
    ]
    assert_same_rows(
        compute_length_quantiles(histogram, probabilities), expected_quantiles
    )


def test_counts_tokens_in_very_long_whitespace_run(spark):
    assert Vocabulary.read(spark).counter()(" " * 1_200_000 + "x") == 1_200_000


def test_supports_sentencepiece_models_and_rejects_unsupported_files(spark):
    assert vocabulary(spark, "piece_bpe_32k.model").counter()("the cat") == 2
    with pytest.raises(ValueError):
        vocabulary(spark, "README.md")
