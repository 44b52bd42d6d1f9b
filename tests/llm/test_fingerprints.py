"""Test SpotSigs fingerprinting and matching against a reference implementation."""

import random
import re

import pytest
from pyspark.sql import functions as F

from channelmill.llm.fingerprints import (
    SpotSigs,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    jaccard,
    generate_words,
    make_edge_case_documents,
)
from tests.samples import table


def signatures(text: str, spots: SpotSigs = SpotSigs()) -> frozenset:
    words = re.findall(r"[^\W_]+", text.lower())
    stopwords = spots.anchors | spots.skipped
    spot_signatures = set()
    for pos, word in enumerate(words):
        if word in spots.anchors:
            content_words = [token for token in words[pos:] if token not in stopwords]
            spot_signatures.add(
                (
                    word,
                    *content_words[spots.distance - 1 :: spots.distance][: spots.chain],
                )
            )
    return frozenset(spot_signatures or words)


def make_article(seed, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice([word, word, f"{word},", "The", "is", "of"])
        for word in generate_words(seed, count)
    )


@pytest.mark.parametrize("spots", [SpotSigs(), SpotSigs(chain=3, distance=2)])
def test_fingerprint_similarity_matches_signature_jaccard(spark, spots):
    pairs = [
        (make_article(n, 120), edited(make_article(n, 120 - n), n, n))
        for n in range(40)
    ] + [("no anchor", "anchor")]
    fingerprints = (spots.fingerprint(F.col(column)) for column in "ab")
    result = table(spark, "a string, b string", pairs).select(
        "*", jaccard_similarity(*fingerprints)
    )
    assert_same_rows(
        result,
        [
            (*pair, jaccard(*(signatures(text, spots) for text in pair)))
            for pair in pairs
        ],
    )


def test_navigation_boilerplate_is_ignored_and_empty_texts_match(spark):
    article = "The cat is on a warm mat today"
    pairs = table(
        spark,
        "a string, b string",
        [(article, f"Home | News | {article} | Login"), (None, "?"), ("", article)],
    )
    fingerprints = (SpotSigs().fingerprint(pairs[column]) for column in "ab")
    assert collect_rows(pairs.select(jaccard_similarity(*fingerprints))) == [
        (1,),
        (1,),
        (0,),
    ]


def test_length_filter_skips_pairs_that_cannot_reach_the_threshold(spark):
    similarities = [
        jaccard_similarity(F.lit("A"), F.lit("A B C D"), threshold)
        for threshold in (0.25, 0.3)
    ]
    assert tuple(spark.range(1).select(*similarities).first()) == (0.25, 0.0)


def test_every_near_duplicate_references_an_earlier_match(spark):
    texts = [
        edited(make_article(n % 30, 40 + 9 * (n % 30)), n, n % 9) for n in range(200)
    ]
    signature_sets = list(map(signatures, texts))
    duplicate_of = dict(
        collect_rows(
            fingerprint_documents(documents(spark, enumerate(texts))).drop(
                "fingerprint"
            )
        )
    )
    assert 30 < list(duplicate_of.values()).count(None) < 150
    for doc_id, doc_signatures in enumerate(signature_sets):
        assert duplicate_of[doc_id] in (
            [
                other_id
                for other_id in range(doc_id)
                if jaccard(doc_signatures, signature_sets[other_id]) >= 0.8
            ]
            or [None]
        )


def test_fingerprints_every_edge_case_row(spark):
    result = fingerprint_documents(make_edge_case_documents(spark)).select(
        "doc_id", F.col("fingerprint") != "", "near_copy_of"
    )
    expected = [
        (row[0], bool(signatures(row[1] or "")), 4 if row[0] == 2**63 - 1 else None)
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(result, expected)
