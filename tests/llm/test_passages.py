"""Tests for paragraph and passage deduplication, using all-pairs comparison and injected duplicates."""

from itertools import combinations

import pytest

from channelmill.llm.passages import (
    PassageDedupConfig,
    remove_repeated_passages,
    tune_bands,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_components,
    documents,
    edited,
    jaccard,
    make_edge_case_documents,
    generate_text,
    shingles_of,
)


def test_tune_bands_maximizes_selectivity_at_target_recall():
    assert tune_bands(0.8, 0.999, 96) == (18, 5)
    with pytest.raises(ValueError):
        tune_bands(0.1, 0.999, 8)


def test_keeps_each_paragraph_cluster_only_in_first_document(spark):
    paragraphs = {
        (n // 3, n % 3): edited(generate_text(n % 23, 90), n, n % 4) for n in range(240)
    }
    shingle_sets = {key: shingles_of(text) for key, text in paragraphs.items()}
    components = find_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if jaccard(*map(shingle_sets.get, pair)) >= 0.8
        ),
    )

    def build_text(doc_id: int, should_keep) -> str:
        return "\nshort line\n".join(
            paragraphs[doc_id, n] if should_keep((doc_id, n)) else "" for n in range(3)
        )

    docs = documents(
        spark, [(doc_id, build_text(doc_id, bool)) for doc_id in range(80)]
    )
    expected = [
        (doc_id, build_text(doc_id, lambda key: min(components[key])[0] == key[0]))
        for doc_id in range(80)
    ]
    paragraph_only_config = PassageDedupConfig(sure_words=1000)
    assert 23 < len(set(map(frozenset, components.values()))) < 200
    assert_same_rows(
        remove_repeated_passages(docs, paragraph_only_config).select("doc_id", "text"),
        expected,
    )


def test_removes_fifty_word_passages_within_paragraphs_and_keeps_shorter_duplicates(
    spark,
):
    rows = []
    for n in range(60):
        passage = generate_text(f"passage {n}", 50 if n % 2 else 39, "ru")
        duplicate = passage.upper().replace(" ", "\n", n % 7)
        rows += [
            (n, f"{generate_text(n, 70)} {passage} {generate_text(-n - 1, 9)}"),
            (100 + n, f"é{n} {duplicate} {generate_text(100 + n, 80)}"),
        ]
    texts = dict(rows)
    for doc_id, text, removed_chars, spans in remove_repeated_passages(
        documents(spark, rows)
    ).collect():
        original = texts[doc_id]
        if doc_id > 100 and doc_id % 2:
            [(start, end)] = spans
            assert (text, removed_chars) == (
                original[:start] + original[end:],
                end - start,
            )
            assert (
                original[start:end].isupper() and len(original[start:end].split()) >= 40
            )
        else:
            assert (text, removed_chars, spans) == (original, 0, [])


def test_removes_entire_duplicate_when_first_document_has_partial_match(spark):
    rows, expected = [], []
    for n in range(40):
        passage = generate_text(f"passage {n}", 50 + n, "ru")
        prefix = generate_text(f"before {n}", n % 14, "de")
        suffix = generate_text(f"after {n}", n % 13, "de")
        earlier_rows = [
            (100 + n, f"{generate_text(n, 70)} {passage} {generate_text(-n - 1, 30)}")
        ]
        rows += [
            *earlier_rows,
            (200 + n, f"{prefix} {passage.upper().replace(' ', '\n', n % 7)} {suffix}"),
        ]
        if n % 2:
            rows.append(
                (
                    n,
                    f"{generate_text(f'first {n}', 70)} {' '.join(passage.split()[3:-3])}",
                )
            )
        expected.append((200 + n, f"{prefix}  {suffix}"))
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(result.filter("doc_id >= 200").select("doc_id", "text"), expected)


def test_removes_near_duplicates_split_across_short_lines(spark):
    rows, expected = [], []
    for n in range(12):
        words = generate_text(f"passage {n}", 70).split()
        first_half = " ".join(words[:35])
        second_half = " ".join(words[36:])
        original = (" ", "\n")[n % 2].join([first_half, f"{words[35]} {second_half}"])
        prefix = ["", f"{generate_text(n, 45)}\n", f"{generate_text(n, 30)}\n\n"][n % 3]
        rows += [
            (n, original),
            (100 + n, f"{prefix}{first_half}\nchanged {second_half}"),
        ]
        expected += [(n, original), (100 + n, prefix)]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_edge_case_rows_are_unchanged_except_duplicate_with_higher_id(spark):
    expected = [
        (doc_id, "" if doc_id == 2**63 - 1 else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        remove_repeated_passages(make_edge_case_documents(spark)).select(
            "doc_id", "text"
        ),
        expected,
    )
