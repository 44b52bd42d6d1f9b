"""Tests for the array helpers and vectorised word splitter against pure Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from channelmill.llm import arrays
from channelmill.llm.words import Words, compute_minhash_signatures
from tests.llm.corpus import (
    find_components,
    edited,
    jaccard,
    generate_text,
    shingles_of,
    split_words,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.text("ab \n\x00é😀", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    array = pa.array(["not part of the slice", *texts], pa.string())[1:]
    words = Words.between_spaces(array)
    expected = [word for text in texts for word in split_words(text)]
    spans = zip(arrays.owners(words.bounds), *words.char_positions(array))
    assert [
        texts[text_index][start:end] for text_index, start, end in spans
    ] == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_alphanumeric_words_ignore_case_and_punctuation():
    words = Words.alphanumeric(pa.array(["«Größe» — οδός 42.", "GRÖSSE!! ΟΔΌΣ,42"]))
    assert (
        words.counts.tolist() == [3, 3]
        and words.hashes[:3].tolist() == words.hashes[3:].tolist()
    )


def test_minhash_approximates_jaccard_similarity():
    texts = [generate_text(1, 300), edited(generate_text(1, 300), 1, 12)]
    words = Words.between_spaces(pa.array(texts))
    left, right = compute_minhash_signatures(
        *words.shingles(words.bounds[:-1], words.bounds[1:], 5), count=4000, seed=1
    )
    assert abs((left == right).mean() - jaccard(*map(shingles_of, texts))) < 0.03


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_merge_labels_assigns_min_node_of_each_connected_component(edges):
    labels = np.arange(20)
    arrays.merge_labels(labels, *np.array(edges, int).reshape(-1, 2).T)
    assert labels.tolist() == [
        min(component) for component in find_components(range(20), edges).values()
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_keys_across_batches(keys, size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(size)
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert sum(rebatched, []) == sorted(keys) and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))
