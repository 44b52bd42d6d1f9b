"""Tests for positive-unlabelled learning, evaluated on held-out labels. The low-quality texts are synthetic."""

import numpy as np
import pytest

from channelmill.llm import queries
from channelmill.llm.documents import read_table
from channelmill.llm.quality import score_quality
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.samples import table


def make_text(doc_id: int) -> str:
    text = generate_text(doc_id, 20 + doc_id % 90)
    low_quality_variants = {
        0: text.upper().replace(" ", "!! "),
        1: " ".join(text.split()[:2] * 30),
    }
    return low_quality_variants.get(doc_id % 5, text)


def test_learns_quality_and_class_prior_from_positive_labels_only(spark):
    docs = documents(spark, [(n, make_text(n)) for n in range(1000)])
    trusted_ids = table(
        spark, "doc_id bigint", [(n,) for n in range(1000) if n % 5 > 1 and n % 7 < 2]
    )
    scores, model = score_quality(docs, trusted_ids)
    assert model.prior == pytest.approx(0.6, abs=0.05)
    assert all(
        (score > 0.5) == (doc_id % 5 > 1) for doc_id, score in collect_rows(scores)
    )
    assert_same_rows(docs.select("doc_id", model.score()), scores)


def test_predicts_held_out_labels(spark, small_folder):
    labelled_scores = queries.quality_scores(spark, small_folder).join(
        read_table(spark, small_folder, "labels"), "doc_id"
    )
    held_out = labelled_scores.filter("held_out").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in held_out if row.quality == quality]
            )
            >= 0.9
        )


@pytest.mark.parametrize("trusted_ids", [[], [4, 4, 6, None, 99]])
def test_scores_all_edge_case_rows(spark, trusted_ids):
    scores, _ = score_quality(
        make_edge_case_documents(spark),
        table(spark, "doc_id bigint", [(n,) for n in trusted_ids]),
    )
    if trusted_ids:
        assert scores.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
        assert scores.filter("doc_id BETWEEN 1 AND 3 AND score > 0").isEmpty()
    else:
        assert_same_rows(
            scores,
            [
                (doc_id, 0.5 if split_words(text) else 0.0)
                for doc_id, text, *_ in EDGE_CASE_ROWS
            ],
        )
