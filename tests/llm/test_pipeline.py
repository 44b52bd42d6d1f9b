"""Tests for each pipeline stage, and for queries on empty tables and after shuffle output loss."""

from pathlib import Path

import pytest

import corpus_pipeline
from channelmill.llm import queries
from channelmill.llm.fingerprints import fingerprint_documents
from channelmill.sources.scratch import get_checkpoint_folder
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import table
from tests.test_recovery import losing_shuffle_output

BENCHMARK_ITEM = generate_text("made-up benchmark item", 25)
CLEAN_ROWS = [
    (100 + n, generate_text(n, 80, lang), lang, f"source {n % 4}")
    for n, lang in enumerate(["en", "de", "ru"] * 10)
]
DIRTY_ROWS = [
    (200, "1234 5678"),
    (201, f"{CLEAN_ROWS[0][1]}\n{generate_text('own', 30)}"),
    (202, CLEAN_ROWS[3][1]),
    (203, CLEAN_ROWS[6][1].replace(" ", "\n", 40).replace("\n", " ", 39)),
    (
        204,
        f"{generate_text('before', 50)} {BENCHMARK_ITEM} {generate_text('after', 50)}",
    ),
]


def write_corpus(spark, folder: Path, rows: list[tuple]) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(folder / "documents")
    )
    table(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)] if rows else []
    ).write.parquet(str(folder / "benchmark"))
    table(spark, "doc_id bigint, quality int", []).write.parquet(str(folder / "labels"))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        EDGE_CASE_ROWS + CLEAN_ROWS + DIRTY_ROWS,
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty corpus"), [])


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(
    spark, folder, tmp_path
):
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {row[0] for row in collect_rows(input_docs)}
            - {row[0] for row in collect_rows(docs)}
        )
    assert dropped_ids == [{1, 2, 3, 7, 8, 200}, {202, 2**63 - 1}, {203}, {204}]
    texts = set(collect_rows(docs.select("doc_id", "text")))
    assert texts >= {row[:2] for row in CLEAN_ROWS} | {(201, generate_text("own", 30))}

    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} == {
        doc_id for doc_id, _ in texts
    }
    assert sum(block.words for block in blocks) == pytest.approx(
        1.5 * sum(len(t.split()) for _, t in texts), abs=4
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.mix_sources,
        queries.near_duplicate_classes,
        queries.dedup_passages,
        queries.quality_scores,
        queries.benchmark_leaks,
        queries.predicted_languages,
        queries.token_length_histogram,
        queries.dedup_lines,
        queries.language_model_scores,
    ],
)
def test_empty_corpus_returns_no_rows_and_leaves_at_most_one_checkpoint(
    spark, empty_corpus, query
):
    checkpoint_folder = Path(get_checkpoint_folder(spark))
    existing_paths = set(checkpoint_folder.iterdir())
    assert query(spark, empty_corpus).isEmpty()
    assert len(set(checkpoint_folder.iterdir()) - existing_paths) <= 1


def test_empty_input_produces_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("query", [queries.dedup_lines, queries.language_model_scores])
def test_results_are_unchanged_after_shuffle_output_loss(spark, folder, query):
    expected = collect_rows(query(spark, folder))
    with losing_shuffle_output(spark, first_pause=0.5):
        assert_same_rows(query(spark, folder), expected)
