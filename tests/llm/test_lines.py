"""Tests for line deduplication against a brute-force pairwise reference implementation."""

import random
import re
from fractions import Fraction

import pytest

from channelmill.llm import set_join
from channelmill.llm.lines import remove_repeated_lines, apply_line_dedup
from channelmill.llm.workspace import Workspace
from channelmill.sources.scratch import materialize
from tests.comparing import assert_same_rows, get_final_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    make_edge_case_documents,
    split_words,
)


def brute_force_line_dedup(texts: list[str], threshold: Fraction) -> list[tuple]:
    seen, expected = [], []
    for doc_id, text in enumerate(texts):
        kept_lines = []
        for line in text.split("\n"):
            words = set(split_words(line.lower()))
            if not words or not any(
                len(words & other) >= threshold * len(words | other) for other in seen
            ):
                kept_lines.append(line)
            seen.append(words)
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(kept_lines),
                text.count("\n") + 1 - len(kept_lines),
            )
        )
    return expected


def make_varied_lines() -> list[str]:
    """Generate lines from a small vocabulary, plus edited and shortened variants of lines in each size class."""
    rng = random.Random(9)
    lines = [
        " ".join(rng.choices("abcdefghijKk", k=rng.randint(0, 12))) for _ in range(300)
    ]
    for size in (5, 10, 25, 57, 58, 66, 129, 130, 150, 400):
        base_words = [f"w{size}-{index}" for index in range(size)]
        lines += [
            edited(" ".join(base_words), n, rng.randint(0, size // 5))
            for n in range(20)
        ]
        lines += [
            "\t".join(rng.sample(base_words, size - rng.randint(0, size // 3))) + "\r"
            for _ in range(10)
        ]
    return rng.sample(lines, len(lines))


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_line_dedup_matches_brute_force(spark, threshold):
    lines = make_varied_lines()
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = remove_repeated_lines(documents(spark, enumerate(texts)), float(threshold))
    assert_same_rows(result, brute_force_line_dedup(texts, threshold))


def test_edge_case_rows_are_unchanged_except_duplicate_with_higher_id(spark):
    expected = [
        (doc_id, "", 1) if doc_id == 2**63 - 1 else (doc_id, text, 0)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        remove_repeated_lines(make_edge_case_documents(spark)).drop("kept_lines"),
        expected,
    )


def test_line_dedup_preserves_schema_and_drops_emptied_documents(spark):
    rows = [
        (None, "menu\nunnamed"),
        (1, "Menu\nfirst"),
        (2, "menu\n\nsecond"),
        (3, "menu\n"),
        (4, ""),
    ]
    docs = documents(spark, rows)
    expected = documents(
        spark, [(None, "unnamed"), (1, "Menu\nfirst"), (2, "\nsecond"), (4, "")]
    )
    result = apply_line_dedup(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, collect_rows(expected))


@pytest.mark.parametrize("broadcast", [True, False])
def test_shuffles_tokens_only_for_candidate_lines(
    spark, configure, monkeypatch, capsys, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if not broadcast:
        monkeypatch.setattr(set_join, "_BROADCAST_BLOCKS", 0)
    materializations = []
    original_materialize = Workspace.materialize

    def materialize_spy(workspace, df, **options):
        materialized_df = original_materialize(workspace, df, **options)
        if "tokens" in df.columns:
            df.explain("formatted")
            materializations.append(
                (
                    materialized_df.count(),
                    bool(
                        re.search(
                            r"\) Exchange\nInput.*tokens#", capsys.readouterr().out
                        )
                    ),
                )
            )
        return materialized_df

    monkeypatch.setattr(Workspace, "materialize", materialize_spy)
    texts = [" ".join(f"w{line}-{word}" for word in range(10)) for line in range(1200)]
    texts += [f"{text} more" for text in texts[::12]] + [
        texts[1].upper(),
        texts[2].replace(" ", " \t"),
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, enumerate(texts))),
        brute_force_line_dedup(texts, Fraction(4, 5)),
    )
    assert materializations == [(1301, False), (202, not broadcast)]


def test_prefixes_start_with_rarest_token_without_copying_rank_masks_per_row(spark):
    lines = spark.range(50).selectExpr(
        "id AS item", "concat('a b rare', id div 2, ' c') AS line"
    )
    token_sets = lines.withColumn(
        "tokens", set_join.token_set(lines["line"])
    ).repartition(2)
    prefixes = set_join._build_prefixes(
        token_sets,
        materialize(set_join._compute_frequency_rank_masks(token_sets)),
        set_join._JaccardThreshold(4, 5),
    )
    assert "AS flips" not in get_final_plan(prefixes)
    assert len({tuple(row.prefix) for row in prefixes.collect()}) == 25
