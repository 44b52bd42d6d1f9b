"""Tests for language identification, using exact kernel ridge regression and held-out documents."""

import re

import numpy as np
import pytest

from channelmill.llm import queries
from channelmill.llm.documents import read_table
from channelmill.llm.language import (
    fit_language_model,
    identify_languages,
    keep_known_languages,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

LANGUAGES = ["de", "en", "ru"]
TRAINING_ROWS = [
    (n, generate_text(n, 3 + n, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(45)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS))


def kernel(left: list[str], right: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[bytes]:
        padded = f"   {text}    ".encode()
        return {
            padded[end - size : end]
            for end in range(4, len(padded) + 1)
            for size in range(1, 5)
        }

    left, right = (list(map(extract_ngrams, texts)) for texts in (left, right))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
    )


def test_scores_match_exact_regression_when_all_texts_are_landmarks(spark, model):
    texts = [
        f"{generate_text(-n, 9, LANGUAGES[n % 3])} {generate_text(-n, n % 7, 'de')}".strip()
        for n in range(1, 30)
    ]
    train_texts = [row[1] for row in TRAINING_ROWS]
    targets = np.eye(3)[[n % 3 for n in range(45)]]
    exact_scores = kernel(texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(45), targets
    )
    _, predicted_langs, scores = zip(
        *sorted(
            collect_rows(identify_languages(documents(spark, enumerate(texts)), model))
        )
    )
    assert list(predicted_langs) == [
        LANGUAGES[index] for index in exact_scores.argmax(1)
    ]
    assert np.allclose(scores, exact_scores.max(1).clip(0, 1), atol=0.005)


def test_predicts_language_of_held_out_documents(spark, small_folder):
    docs = read_table(spark, small_folder, "documents")
    predictions = queries.predicted_languages(spark, small_folder).join(docs, "doc_id")
    is_correct = [
        row.lang == row.lang_pred for row in predictions.filter("held_out").collect()
    ]
    assert 200 < len(is_correct) < 300 and np.mean(is_correct) >= 0.98


def test_fits_and_predicts_on_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    predictions = identify_languages(docs, fit_language_model(docs)).filter(
        "doc_id IS DISTINCT FROM 7"
    )
    flagged_rows = [
        (row[0], row[2], bool(re.search(r"[^\W\d]", row[1] or "")))
        for row in EDGE_CASE_ROWS
        if row[0] != 7
    ]
    expected = [
        (doc_id, lang if has_letter else "und", has_letter)
        for doc_id, lang, has_letter in flagged_rows
    ]
    assert_same_rows(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0"), expected
    )


def test_filters_out_unknown_languages(spark, model):
    docs = documents(
        spark,
        enumerate(
            [generate_text("new", 30, "de"), "これは日本語の文章です", "1 + 1", None]
        ),
    )
    assert collect_rows(keep_known_languages(docs, model).select("doc_id")) == [(0,)]


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = documents(spark, [(1, generate_text(1, 9), None), (2, "42", "en")])
    untrained_model = fit_language_model(docs)
    assert_same_rows(
        identify_languages(docs, untrained_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert collect_rows(
        keep_known_languages(docs, untrained_model).select("doc_id")
    ) == [(1,)]
