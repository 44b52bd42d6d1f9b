"""Tests that data mixes meet their per-source targets and that blocks match their source texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from channelmill.llm import mixing, queries, sql
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    group_by_key,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.samples import table

WEIGHTS_SCHEMA = "source string, weight double"
SOURCES = ["hot", "hot", "hot", "mid", "mid", "tiny", None, "unwanted"]
ROWS = [
    (n, generate_text(n, 3 if n % 8 == 5 else n % 50), "en", SOURCES[n % 8])
    for n in range(400)
]


def plan_small_mix(spark, docs) -> mixing.MixPlan:
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("hot", 1.0), ("mid", 2.0), ("tiny", 5.0), (None, 1.0), ("unwanted", None)],
    )
    return mixing.plan_mix(docs, weights, budget=1.0, block_words=16, shard_blocks=32)


@pytest.fixture(scope="module")
def mix(spark):
    return plan_small_mix(spark, documents(spark, ROWS))


def assert_targets_met(usage: list) -> None:
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source_rows in group_by_key((row.source, row) for row in usage).values():
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 0.5


def test_index_permutations_are_bijective_and_differ_by_key(spark):
    permutations = table(spark, "size int, key int", [(1, 1), (2, 1), (97, 1), (97, 2)])
    indexes = permutations.selectExpr("*", "explode(sequence(0, size - 1)) AS n")
    permuted = collect_rows(
        indexes.select(
            F.struct("size", "key"),
            mixing.permute(F.col("n"), F.col("size"), F.col("key")),
        )
    )
    orders = group_by_key(permuted)
    assert all(
        sorted(order) == list(range(size)) for (size, _), order in orders.items()
    )
    assert sum(a == b for a, b in zip(orders[97, 1], orders[97, 2])) < 8


def test_redistributes_excess_of_capped_source_by_weight(mix):
    usage = mix.usage().collect()
    sizes, targets = (
        {row.source: row[column] for row in usage}
        for column in ("source_size", "target")
    )
    words_per_weight = (sum(sizes.values()) - 2 * sizes["tiny"]) / 4
    assert targets == pytest.approx(
        {
            "hot": words_per_weight,
            "mid": 2 * words_per_weight,
            None: words_per_weight,
            "tiny": 300,
            "unwanted": 0,
        }
    )
    assert_targets_met(usage)


def test_shards_are_full_and_shuffled_with_unique_blocks_per_epoch(mix):
    slots = mix.slots.collect()
    shards = group_by_key((row.shard, row) for row in slots)
    assert sorted((row.shard, row.slot) for row in slots) == [
        divmod(n, 32) for n in range(len(slots))
    ]
    assert (
        max(Counter((row.source, row.epoch, row.block) for row in slots).values()) == 1
    )
    counts = [
        sum(row.source == "mid" for row in shard)
        for shard in shards.values()
        if len(shard) == 32
    ]
    assert len(set(counts)) > 3 and 5 <= min(counts) and max(counts) <= 26


def test_written_blocks_match_source_spans(spark, mix, tmp_path):
    mixing.write_shards(mix.blocks(documents(spark, ROWS)), str(tmp_path / "shards"))
    spans = group_by_key(
        ((row.shard, row.slot), row) for row in mix.spans().orderBy("offset").collect()
    )
    blocks = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(blocks) == len(spans) and sum(block.words < 16 for block in blocks) <= 8
    for block in blocks:
        block_spans = spans[block.shard, block.slot]
        words = [
            word
            for span in block_spans
            for word in split_words(ROWS[span.doc_id][1])[span.first_word :][
                : span.words
            ]
        ]
        assert (block.text, block.words, block.doc_ids) == (
            " ".join(words),
            len(words),
            [span.doc_id for span in block_spans],
        )


def test_mix_is_independent_of_partitioning(spark, mix, many_partitions):
    assert_same_rows(
        plan_small_mix(spark, documents(spark, ROWS[::-1]).coalesce(1)).spans(),
        mix.spans(),
    )


def test_mix_includes_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mix = queries.plan_standard_mix(docs)
    usage = mix.usage().collect()
    assert Counter(row[:2] for row in usage) == Counter(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert_targets_met(usage)
    assert sum(
        len(split_words(block.text)) for block in mix.blocks(docs).collect()
    ) == sum(row.taken for row in usage)


def test_standard_mix_meets_reference_sql_targets(spark, small_folder):
    usage = queries.mix_sources(spark, small_folder)
    assert_matches_sql(usage.drop("taken", "source"), sql.MIX_TARGETS, small_folder)
    assert_targets_met(usage.collect())
