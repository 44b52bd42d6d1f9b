"""Test the Hamming index against a full scan, and the detection of injected leaks. Benchmark items are synthetic."""

from collections import Counter

import numpy as np
import pytest

from channelmill.llm.decontamination import (
    HammingIndex,
    drop_contaminated,
    find_contamination,
    compute_window_simhashes,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)
from tests.samples import table

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=50, dtype=np.uint64)
    fingerprints[:2] = 0, 2**64 - 1
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, replace=False))
        for n in range(3000)
    ]
    queries = np.resize(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).search(queries) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("sizes", [[1, 6, 50], [9000]])
def test_sliding_window_simhashes_match_weighted_bit_majority(sizes):
    rng = np.random.default_rng(1)
    shingles = rng.integers(1 << 64, size=10_000, dtype=np.uint64) | 1
    weights = rng.integers(1, 5, size=10_000)
    votes = (
        np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
    ) * weights[:, None]
    prefix_sums = np.vstack([np.zeros(64), votes.cumsum(0)])
    for size, simhashes in compute_window_simhashes(shingles, weights, sizes).items():
        assert np.array_equal(
            simhashes,
            np.packbits(prefix_sums[size:] - prefix_sums[:-size] > 0).view(np.uint64),
        )


@pytest.mark.parametrize("block_bytes", [1 << 21, 1 << 14])
def test_finds_full_quotes_at_their_offsets_and_ignores_half_quotes(spark, block_bytes):
    items = [(size, generate_text(f"item {size}", size, "de")) for size in range(3, 60)]
    rows, expected = [], []
    for size, text in items:
        offset = size % 4 * 10
        rows.append(
            (
                size,
                f"{generate_text(size, offset)} {text.upper().replace(' ', ',\n')}!! {generate_text(-size, size % 3)}",
            )
        )
        rows.append(
            (
                100 + size,
                f"{generate_text(size, 30)} {' '.join(text.split()[: size // 2])} {generate_text(-size, 30)}",
            )
        )
        expected += [
            (size, True, 1.0, [(size, offset, size, 1.0)]),
            (100 + size, False, 0.0, []),
        ]
    result = find_contamination(
        documents(spark, rows),
        table(spark, BENCHMARK_SCHEMA, items),
        block_bytes=block_bytes,
    )
    assert_same_rows(result, expected)


def test_finds_most_quotes_with_one_changed_word(spark):
    items = [(n, generate_text(f"item {n}", 60)) for n in range(100)]
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 20)} {edited(text, n, 1)} {generate_text(-n, 20)}")
            for n, text in items
        ],
    )
    contaminated = (
        find_contamination(docs, table(spark, BENCHMARK_SCHEMA, items))
        .filter("contaminated")
        .collect()
    )
    assert len(contaminated) >= 75 and all(
        0.9 < row.similarity < 1 for row in contaminated
    )


def brute_force_leaks(
    rows: list[tuple], items: list[tuple], threshold: float
) -> list[tuple]:
    """Compare every window with every item and return leaks as (doc id, item id, word offset, similarity)."""

    def get_shingles(text: str) -> list[tuple]:
        return list(zip(*(text.split()[shift:] for shift in range(5))))

    def sum_weights(bag: Counter) -> int:
        return sum(
            count * max(1, 5 - max(item_freq[shingle], 1).bit_length())
            for shingle, count in bag.items()
        )

    item_bags = {item_id: Counter(get_shingles(text)) for item_id, text in items}
    item_freq = Counter(shingle for bag in item_bags.values() for shingle in bag)
    leaks = []
    for doc_id, doc_shingles in ((doc_id, get_shingles(text)) for doc_id, text in rows):
        for item_id, bag in item_bags.items():
            if not bag.keys().isdisjoint(doc_shingles):
                windows = (
                    Counter(doc_shingles[start : start + bag.total()])
                    for start in range(len(doc_shingles))
                )
                dice = [
                    2
                    * sum_weights(bag & window)
                    / (sum_weights(bag) + sum_weights(window))
                    for window in windows
                ]
                leaks.append((doc_id, item_id, dice.index(max(dice)), max(dice)))
    return [leak for leak in leaks if leak[-1] >= threshold]


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_leaks_from_edited_quotes_match_brute_force(spark, threshold):
    texts = [generate_text(f"item {n}", 30 + n % 26) for n in range(260)]
    texts += [
        f"{generate_text('template', 20)} {generate_text(f'question {n}', 25)}"
        for n in range(20)
    ]
    texts += [" ".join([generate_text(f"refrain {n}", 3 + n)] * 5) for n in range(20)]
    items, rows = list(enumerate(texts)), []
    for n, text in items:
        words, pos = text.split(), n % 15
        with_deletion = words[:pos] + words[pos + 1 :]
        with_insertion = [*words[:pos], "added", *words[pos:]]
        quotes = [
            edited(text, n, 1),
            edited(text, n, 2),
            *map(" ".join, (with_deletion, with_insertion, words[:-7])),
        ]
        quotes.append(f"{quotes[1]} {quotes[0]}")
        rows += [
            (
                10 * n + k,
                f"{generate_text(n, n % 4 * 9)} {quote} {generate_text(-n, n % 3 * 9)}",
            )
            for k, quote in enumerate(quotes)
        ]
    result = find_contamination(
        documents(spark, rows),
        table(spark, BENCHMARK_SCHEMA, items),
        threshold=threshold,
    )
    leaks = collect_rows(result.selectExpr("doc_id", "inline(leaks)").drop("words"))
    expected = brute_force_leaks(rows, items, threshold)
    assert len(leaks) == len(expected) > 1000
    assert_same_rows(leaks, expected)


def test_template_shared_by_all_items_is_not_flagged(spark):
    template = generate_text("template", 44)
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(n, f"{template} {generate_text(n, 5)}") for n in range(20)],
    )
    docs = documents(
        spark,
        [
            (1, f"{template} {generate_text('other', 5)}"),
            (2, f"{template} {generate_text(7, 5)}"),
        ],
    )
    result = find_contamination(docs, benchmark, radius=23)
    assert_same_rows(result.select("doc_id", "leaks.item_id"), [(1, []), (2, [7])])


def test_handles_edge_case_documents_and_benchmark_items(spark):
    boundary_text = " ".join(LONG_TEXT.split()[2030:2060])
    items = [
        (1, None),
        (2, " ?"),
        (3, boundary_text),
        (3, boundary_text),
        (4, boundary_text),
        (None, generate_text("no id", 20)),
    ]
    docs = make_edge_case_documents(spark)
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    leaks = {LONG_TEXT: [3, 4], generate_text("no id", 60): [None]}
    result = find_contamination(docs, benchmark).select("doc_id", "leaks.item_id")
    assert_same_rows(
        result, [(doc_id, leaks.get(text, [])) for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        [row for row in collect_rows(docs) if row[1] not in leaks],
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, [(1, generate_text(1, 20))])
    assert_same_rows(drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, [])), docs)
