"""Verify candidate matches by computing exact Jaccard similarities within neighbourhoods of texts.

A neighbourhood is a connected component of the candidate graph. Each text is assigned to its
neighbourhood once, regardless of how many buckets it collided in, and each link is counted once.
Large neighbourhoods are split into slices, and each pair of slices forms a tile that one task
compares by matrix multiplication. Pairs are never materialized as rows: each tile returns a link
count per text and a spanning forest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.graph.algorithms import compute_component_labels
from channelmill.llm.arrays import (
    sum_lists,
    merge_labels,
    find_run_offsets,
    rebatch_by_key,
)
from channelmill.llm.words import Words
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import union_all

SLICE_TEXTS = 768
_SLICE_BYTES = 1 << 21
_REACH = 3
_MATRIX_CELLS = 1 << 22


def compute_text_shingles(
    texts: pa.Array, shingle_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, tokenize on whitespace, and return the word shingles and their per-text offsets."""
    words = Words.between_spaces(pc.utf8_lower(texts))
    return words.shingles(words.bounds[:-1], words.bounds[1:], shingle_width)


def _compute_intersection_sizes(
    sets: list[np.ndarray], left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each set in ``left_mask`` with every other set in ``right_mask``."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[
        order
    ]
    run_offsets = find_run_offsets(elements[order])
    is_shared = np.diff(run_offsets) > 1
    for mask in (left_mask, right_mask):
        is_shared &= sum_lists(mask[set_indices], run_offsets)
    set_indices = set_indices[np.repeat(is_shared, np.diff(run_offsets))]
    columns = np.repeat(np.arange(is_shared.sum()), np.diff(run_offsets)[is_shared])

    intersection_sizes = np.zeros((left_mask.sum(), right_mask.sum()))
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for chunk_start in range(0, is_shared.sum(), chunk_size):
        cells = slice(*columns.searchsorted([chunk_start, chunk_start + chunk_size]))
        incidence_matrix = np.zeros(
            (len(sets), min(chunk_size, is_shared.sum() - chunk_start)), np.float32
        )
        incidence_matrix[set_indices[cells], columns[cells] - chunk_start] = 1
        intersection_sizes += (
            incidence_matrix[left_mask] @ incidence_matrix[right_mask].T
        )
    return intersection_sizes


def _compare_tile(
    tile: pa.RecordBatch, threshold: float, shingle_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tile row's lowest connected set ID and its link count, weighted by the linked sets' copies."""
    set_ids, copies, slice_ids = (
        tile[name].to_numpy() for name in ("set_id", "copies", "slice")
    )
    shingles, bounds = compute_text_shingles(tile["text"], shingle_width)
    sets = [
        hashes[find_run_offsets(hashes)[:-1]]
        for hashes in map(np.sort, np.split(shingles, bounds[1:-1]))
    ]
    sizes = np.array([len(hashes) for hashes in sets])
    left_mask = slice_ids == slice_ids.min()
    right_mask = slice_ids == slice_ids.max()
    labels = np.arange(len(set_ids))
    link_counts = np.zeros(len(set_ids), np.int64)
    is_cross_slice = tile["crosses"][0].as_py()
    if is_cross_slice and left_mask.all():
        return set_ids, link_counts

    intersection_sizes = _compute_intersection_sizes(sets, left_mask, right_mask)
    adjacency = (
        intersection_sizes
        / (sizes[left_mask, None] + sizes[right_mask] - intersection_sizes)
        >= threshold
    )
    adjacency &= set_ids[left_mask, None] != set_ids[right_mask]
    link_counts[left_mask] = adjacency @ copies[right_mask]
    link_counts[right_mask] = copies[left_mask] @ adjacency
    rows, columns = np.nonzero(adjacency)
    merge_labels(
        labels, np.flatnonzero(left_mask)[rows], np.flatnonzero(right_mask)[columns]
    )
    return set_ids[labels], link_counts


def _assign_slices(members: DataFrame) -> DataFrame:
    """Add each neighbourhood's number of ``slices`` and each member's ``slice``."""
    required_slices = F.ceil(
        F.greatest(
            F.count("*") / SLICE_TEXTS, F.sum(F.octet_length("text")) / _SLICE_BYTES
        )
    )
    slice_counts = members.groupBy("neighbourhood").agg(
        F.least(required_slices, F.count("*")).alias("slices")
    )
    return join_skewed(members, slice_counts, "neighbourhood").withColumn(
        "slice", F.pmod("set_id", "slices")
    )


def _replicate_to_tiles(sliced_members: DataFrame, target_slices: Column) -> DataFrame:
    """Replicate each member once per slice it is compared with, which may include its own."""
    slice_pair = F.least("slice", "other"), F.greatest("slice", "other")
    tile_cols = F.xxhash64("neighbourhood", *slice_pair).alias("tile"), (
        F.col("slice") != F.col("other")
    ).alias("crosses")
    return sliced_members.withColumn("other", F.explode(target_slices)).select(
        *tile_cols, "slice", "set_id", "copies", "text"
    )


def _build_spanning_forest(
    tiles: DataFrame, threshold: float, shingle_width: int
) -> DataFrame:
    """Return one row per tile and linked set: its ID (``source``), root (``target``) and link count (``links``)."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            offsets = find_run_offsets(batch["tile"].to_numpy()).tolist()
            results = [
                _compare_tile(batch[start:end], threshold, shingle_width)
                for start, end in zip(offsets, offsets[1:])
            ]
            roots, link_counts = map(np.concatenate, zip(*results))
            yield pa.record_batch(
                {"source": batch["set_id"], "target": roots, "links": link_counts}
            ).filter(link_counts > 0)

    partitioned_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "set_id")
    return partitioned_tiles.mapInArrow(
        compare_tiles, "source long, target long, links long"
    )


def _labels(forest: DataFrame, workspace: Workspace) -> DataFrame:
    return compute_component_labels(
        forest.drop("links").filter("source != target"), workspace
    ).toDF("set_id", "label")


def _all_slices() -> Column:
    return F.sequence(F.lit(0), F.col("slices") - 1)


def link_neighbours(
    members: DataFrame, threshold: float, shingle_width: int, workspace: Workspace
) -> DataFrame:
    """Return the component ``label`` and number of ``links`` for each linked ``set_id``.

    ``members`` has one row per ``set_id``, with its ``neighbourhood``, a ``text`` of at least one word
    and a ``copies`` count that weights links to it. Counting links requires comparing every tile in
    a neighbourhood.
    """
    members = workspace.materialize(members)
    forest = workspace.materialize(
        _build_spanning_forest(
            _replicate_to_tiles(_assign_slices(members), _all_slices()),
            threshold,
            shingle_width,
        )
    )
    workspace.release(members)
    link_counts = forest.groupBy(F.col("source").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    return _labels(forest, workspace).join(link_counts, "set_id")


def connect_neighbours(
    members: DataFrame, threshold: float, shingle_width: int, workspace: Workspace
) -> DataFrame:
    """Compute the same components as ``link_neighbours``, without link counts.

    Runs in linear time on a large cluster of near-duplicates. Each slice is first compared with a
    few nearby slices, which connects most of the cluster. Only members outside the largest component
    are then compared with all slices.
    """
    members = workspace.materialize(members)
    num_slices = F.col("slices")
    sliced_members = _assign_slices(members)
    nearby_slices = F.array_distinct(
        F.array(
            *(
                F.pmod(F.col("slice") + offset, num_slices)
                for offset in range(-_REACH, _REACH + 1)
            )
        )
    )
    forest = workspace.materialize(
        _build_spanning_forest(
            _replicate_to_tiles(sliced_members, nearby_slices), threshold, shingle_width
        )
    )
    labels = _labels(forest, workspace)
    partially_compared = sliced_members.filter(num_slices > 2 * _REACH + 1)
    if partially_compared.isEmpty():
        return labels

    labelled = partially_compared.join(labels, "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id")
    )
    labelled = workspace.materialize(labelled)
    component_sizes = labelled.groupBy("neighbourhood", "label").count()
    largest_components = component_sizes.groupBy("neighbourhood").agg(
        F.max(F.struct("count", "label"))["label"].alias("label")
    )
    remaining = join_skewed(
        labelled, largest_components, ["neighbourhood", "label"], "left_anti"
    )
    sliced_remaining = _assign_slices(
        remaining.withColumn("others", _all_slices()).drop("slices")
    )
    # Give the remaining members negative slice IDs so their tiles do not collide with any others.
    remaining_slice_ids = sliced_remaining.select(
        "neighbourhood", F.sequence(-num_slices, F.lit(-1)).alias("others")
    ).distinct()
    sides = sliced_remaining.withColumn("slice", -1 - F.col("slice")), join_skewed(
        labelled, remaining_slice_ids, "neighbourhood"
    )
    tiles = union_all(_replicate_to_tiles(side, F.col("others")) for side in sides)
    return _labels(
        forest.union(
            workspace.materialize(
                _build_spanning_forest(tiles, threshold, shingle_width)
            )
        ),
        workspace,
    )
