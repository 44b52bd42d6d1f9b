"""Test the chosen-path join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import pytest

from channelmill.llm import chosen_path, neighbourhoods
from channelmill.llm.chosen_path import (
    ChosenPathConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.comparing import assert_same_rows, collect_rows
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


def brute_force_clusters(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    shingle_sets = [shingles_of(row[1]) for row in rows]
    pairs = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if jaccard(*(shingle_sets[n] for n in pair)) >= threshold
    ]
    degrees = Counter(index for pair in pairs for index in pair)
    return [
        (
            rows[index][0],
            min((rows[n][0] for n in members if rows[n][0] is not None), default=None),
            degrees[index],
        )
        for index, members in find_components(range(len(rows)), pairs).items()
    ]


def make_varied_texts() -> list[str]:
    """Build a large near-duplicate cluster, pairs near the threshold, a chain, and partly templated texts."""
    cluster = [edited(generate_text("group", 150), n, n % 5) for n in range(120)]
    pairs = [
        edited(generate_text(n, 100), n, num_edits)
        for n in range(40)
        for num_edits in (0, 1 + n % 4)
    ]
    chain = [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    templated = [
        f"{generate_text('template', 60)} {generate_text(f'own {n}', 40)}"
        for n in range(100)
    ]
    return [
        *cluster,
        *pairs,
        *chain,
        *templated,
        "Two words",
        "two  WORDS",
        "two words more",
    ]


@pytest.mark.parametrize(
    "paths",
    [
        ChosenPathConfig(),
        ChosenPathConfig(small_bucket=4, task_bucket=50),
        ChosenPathConfig(threshold=0.45, small_bucket=16),
    ],
    ids=["default", "deep trees", "low threshold"],
)
def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, paths):
    monkeypatch.setattr(neighbourhoods, "SLICE_TEXTS", 30)
    rows = list(enumerate(make_varied_texts()))
    assert_same_rows(
        jaccard_join(documents(spark, rows), paths),
        brute_force_clusters(rows, paths.threshold),
    )


def test_clusters_are_unchanged_when_most_tiles_of_a_large_group_are_skipped(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "SLICE_TEXTS", 2)
    rows = list(enumerate(make_varied_texts()))
    expected_ids = {(cluster_id,) for _, cluster_id, _ in brute_force_clusters(rows)}
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"), expected_ids
    )


def test_few_repetitions_meet_target_recall_at_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "_PLANNED_DEPTH", 0)
    texts = [generate_text(n, length) for n in range(1000) for length in (44, 54)]
    assert jaccard(*map(shingles_of, texts[:2])) == 0.8
    matched = jaccard_join(
        documents(spark, enumerate(texts)), ChosenPathConfig(recall=0.95)
    ).filter("links = 1")
    assert 0.95 <= matched.count() / len(texts) < 1


def test_edge_case_rows_are_matched_on_words_only(spark):
    assert_same_rows(
        jaccard_join(make_edge_case_documents(spark)),
        brute_force_clusters(EDGE_CASE_ROWS),
    )


def test_deduplication_keeps_one_intact_row_per_cluster(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(
        drop_near_duplicates(docs),
        {row for row in collect_rows(docs) if row[0] != 2**63 - 1},
    )
