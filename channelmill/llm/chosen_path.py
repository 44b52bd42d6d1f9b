"""Jaccard similarity self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Exact duplicates are collapsed, and each distinct set is reduced to a MinHash signature of 128 tokens.
A run starts with all sets in one bucket. Every bucket samples ``1 / threshold`` signature positions on
average, and sets with the same token at a sampled position form a child bucket. A similar pair is thus
expected to share at least one bucket per level, while other pairs quickly separate. A bucket is a leaf if it is

- small: all its pairs are compared by signature; or
- dense: its sets are too similar for splitting to help, and all become candidates.

Spark splits buckets until they fit in a task, and each task finishes its buckets locally. Runs are
repeated until the depths reached imply the target recall for a pair at the threshold.
Candidates are then verified against their full shingle sets, so there are no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.graph.algorithms import compute_component_labels
from channelmill.llm.arrays import (
    get_bytes_and_offsets,
    merge_labels,
    mix64,
    owners,
    ranges,
    find_run_offsets,
    rebatch_by_text_size,
    rebatch_by_key,
)
from channelmill.llm.documents import doc_key, sanitized_text
from channelmill.llm.neighbourhoods import connect_neighbours, link_neighbours
from channelmill.llm.words import Words, compute_minhash_signatures
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import union_all
from channelmill.sources.scratch import materialize

_TOKENS = 128
# Tree depth assumed when choosing the initial number of runs. More runs are added if the trees are deeper.
_PLANNED_DEPTH = 8
_SAMPLED_PAIRS = 8


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity join settings. Only ``threshold`` and ``width`` (words per shingle) define which pairs match."""

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.999
    small_bucket: int = 128
    task_bucket: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
            )

    @property
    def candidate_share(self) -> float:
        """Minimum fraction of matching tokens for a candidate pair: four standard deviations below the threshold."""
        return self.threshold - 4 * math.sqrt(
            self.threshold * (1 - self.threshold) / _TOKENS
        )

    def miss_chance(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no bucket at ``depth`` in a single run."""
        extra_child_prob, num_children = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(depth):
            child_hit_prob = self.threshold * (1 - miss_prob)
            miss_prob = (1 - child_hit_prob) ** num_children * (
                1 - extra_child_prob * child_hit_prob
            )
        return miss_prob


def _compute_signatures(docs: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compute each row's ``set_id``, shared by exact duplicates, and 4-byte MinHash ``tokens`` (null if no words)."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.between_spaces(pc.utf8_lower(batch["text"]))
            starts, ends, is_nonempty = (
                words.bounds[:-1],
                words.bounds[1:],
                words.counts > 0,
            )
            shingles = words.shingles(
                starts[is_nonempty], ends[is_nonempty], config.width
            )
            signatures = iter(
                compute_minhash_signatures(*shingles, _TOKENS, config.seed).astype(
                    np.uint32
                )
            )
            tokens = pa.array(
                [
                    next(signatures).tobytes() if has_words else None
                    for has_words in is_nonempty
                ],
                pa.binary(),
            )
            set_ids = np.where(
                is_nonempty, words.digests(starts, ends), batch["doc_key"].to_numpy()
            )
            yield batch.drop_columns("text").append_column(
                "set_id", pa.array(set_ids)
            ).append_column("tokens", tokens)

    texts = docs.select(
        F.col("doc_id").cast("long"), doc_key(), sanitized_text().alias("text")
    )
    return texts.mapInArrow(
        add_signatures, "doc_id long, doc_key long, set_id long, tokens binary"
    )


class _PathTraversal:
    """Traverses a batch of complete buckets down to their leaves within a single task."""

    def __init__(self, buckets: pa.RecordBatch, config: ChosenPathConfig):
        self._paths = config
        self._ids, first_rows, self._members = np.unique(
            buckets["set_id"], return_index=True, return_inverse=True
        )
        self._tokens = (
            get_bytes_and_offsets(buckets["tokens"].take(first_rows))[0]
            .view(np.uint32)
            .reshape(-1, _TOKENS)
        )
        self._low_bytes = self._tokens.astype(np.uint8)
        self._labels = np.arange(len(self._ids))
        self._path = buckets["path"].to_numpy().view(np.uint64)
        self._run = buckets["run"].to_numpy()

    def _keep(self, rows: np.ndarray) -> None:
        self._members, self._path, self._run = (
            self._members[rows],
            self._path[rows],
            self._run[rows],
        )

    def _agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = self._low_bytes[left] == self._low_bytes[right]
        return np.bitwise_count(matches.view(np.uint64)).sum(1) / _TOKENS

    def _brute_force(self, rows: np.ndarray, bucket_ends: np.ndarray) -> None:
        """Compare each row with all later rows in its bucket, skipping pairs that are already connected."""
        for offset in count(1):
            rows = rows[rows + offset < bucket_ends[rows]]
            if not len(rows):
                return
            left = self._members[rows]
            right = self._members[rows + offset]
            unmerged = np.flatnonzero(self._labels[left] != self._labels[right])
            candidates = unmerged[
                self._agreement(left[unmerged], right[unmerged])
                >= self._paths.candidate_share
            ]
            merge_labels(self._labels, left[candidates], right[candidates])

    def _end_buckets(self) -> None:
        """Merge the candidates in small and dense buckets, and keep the other buckets for splitting."""
        offsets = find_run_offsets(self._path)
        bucket_ids = owners(offsets)
        sizes = np.diff(offsets)
        is_small = sizes[bucket_ids] <= self._paths.small_bucket
        self._brute_force(np.flatnonzero(is_small), offsets[bucket_ids + 1])

        non_first_rows = np.flatnonzero(
            ~is_small & (np.arange(len(bucket_ids)) > offsets[bucket_ids])
        )
        left = self._members[non_first_rows - 1]
        right = self._members[non_first_rows]
        similarity_sums = np.bincount(
            bucket_ids[non_first_rows], self._agreement(left, right), len(sizes)
        )
        is_dense = (similarity_sums >= self._paths.candidate_share * (sizes - 1))[
            bucket_ids
        ]
        merge_labels(
            self._labels,
            left[is_dense[non_first_rows]],
            right[is_dense[non_first_rows]],
        )
        self._keep(~is_small & ~is_dense)

    def _split(self) -> None:
        num_children = (1 / self._paths.threshold + self._path % 1024 / 1024).astype(
            np.int64
        )
        self._keep(np.repeat(np.arange(len(num_children)), num_children))
        branch_hash = mix64(self._path + ranges(1, num_children).view(np.uint64))
        self._path = mix64(
            branch_hash + self._tokens[self._members, branch_hash % _TOKENS]
        )
        self._keep(np.argsort(self._path, kind="stable"))

    def finish(self, depth: int) -> pa.RecordBatch:
        """Complete the traversal and return edges connecting all candidates, plus a row per run with its depth."""
        depths = {}
        while len(self._path):
            depths.update(dict.fromkeys(np.unique(self._run).tolist(), depth))
            self._end_buckets()
            self._split()
            depth += 1
        non_roots = np.flatnonzero(self._labels != np.arange(len(self._labels)))
        edges = pa.table(
            {
                "source": self._ids[non_roots],
                "target": self._ids[self._labels[non_roots]],
            }
        )
        runs = pa.table({"run": list(depths), "depth": list(depths.values())})
        return (
            pa.concat_tables([edges, runs], promote_options="default")
            .combine_chunks()
            .to_batches()[0]
        )


def _token_at(tokens: Column | str, position: Column) -> Column:
    return F.substring(tokens, (position * 4 + 1).cast("int"), 4)


def _split(buckets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each set to its child buckets, identified by ``path``."""
    num_children = F.floor(1 / config.threshold + F.pmod("path", F.lit(1024)) / 1024)
    branch_hash = F.xxhash64("path", "child")
    return buckets.withColumn(
        "child", F.explode(F.sequence(F.lit(1), num_children))
    ).select(
        "set_id",
        "run",
        F.xxhash64(
            branch_hash, _token_at("tokens", F.pmod(branch_hash, F.lit(_TOKENS)))
        ).alias("path"),
    )


def _find_dense_buckets(buckets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return the ``path`` and lowest set id (as ``target``) of each bucket whose sampled pairs are similar."""
    samples = [
        F.min_by("tokens", F.xxhash64(F.lit(seed), "path", "set_id"))
        for seed in range(2 * _SAMPLED_PAIRS)
    ]
    sampled_buckets = buckets.groupBy("path").agg(
        F.min("set_id").alias("target"), F.array(*samples).alias("drawn")
    )

    def tokens_match(index: Column) -> Column:
        pair = F.floor(index / _TOKENS).cast("int")
        position = index % _TOKENS
        return _token_at(F.get("drawn", 2 * pair), position) == _token_at(
            F.get("drawn", 2 * pair + 1), position
        )

    num_comparisons = _SAMPLED_PAIRS * _TOKENS
    num_matches = F.size(
        F.filter(F.sequence(F.lit(0), F.lit(num_comparisons - 1)), tokens_match)
    )
    return sampled_buckets.filter(
        num_matches >= config.candidate_share * num_comparisons
    ).drop("drawn")


def _generate_candidates(
    sets: DataFrame, runs: range, config: ChosenPathConfig, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield candidate edges and depths for the given runs, level by level, until no bucket is too large for a task."""
    buckets = sets.withColumn("run", F.explode(F.lit(list(runs)).cast("array<long>")))
    buckets = buckets.withColumn("path", F.xxhash64(F.lit(config.seed), "run"))
    for depth in count(1):

        def traverse_buckets(
            batches: Iterator[pa.RecordBatch], depth: int = depth
        ) -> Iterator[pa.RecordBatch]:
            return (
                _PathTraversal(batch, config).finish(depth)
                for batch in rebatch_by_key(batches, "path")
            )

        children = _split(buckets, config)
        sizes = children.groupBy("path").count().filter("count > 1")
        non_singletons, level_stats = workspace.measure(
            join_skewed(children, sizes, "path"), largest=F.max("count")
        )
        task_sized = (
            non_singletons.filter(F.col("count") <= config.task_bucket)
            .drop("count")
            .join(sets, "set_id")
        )
        task_sized = task_sized.repartition("path").sortWithinPartitions(
            "path", "set_id"
        )
        yield workspace.materialize(
            task_sized.mapInArrow(
                traverse_buckets, "source long, target long, run long, depth long"
            )
        )
        if (level_stats["largest"] or 0) <= config.task_bucket:
            return

        oversized = non_singletons.filter(F.col("count") > config.task_bucket).drop(
            "count"
        )
        dense_buckets = _find_dense_buckets(oversized.join(sets, "set_id"), config)
        classified, remaining = workspace.measure(
            join_skewed(oversized, dense_buckets, "path", "left"),
            sets=F.count_if(F.col("target").isNull()),
        )
        yield classified.select(
            F.col("set_id").alias("source"),
            "target",
            "run",
            F.lit(depth + 1).alias("depth"),
        )
        if not remaining["sets"]:
            return
        buckets = classified.filter("target IS NULL").join(sets, "set_id")


def _candidates(
    sets: DataFrame, config: ChosenPathConfig, workspace: Workspace
) -> DataFrame:
    """Return edges connecting every candidate pair, adding runs until the target recall is reached."""
    results, runs, miss_prob, run_miss_prob = (
        [],
        range(0),
        1.0,
        config.miss_chance(_PLANNED_DEPTH),
    )
    while miss_prob > 1 - config.recall:
        runs_needed = (
            math.ceil(math.log((1 - config.recall) / miss_prob, run_miss_prob))
            if run_miss_prob
            else 1
        )
        runs = range(runs.stop, runs.stop + runs_needed)
        results.extend(_generate_candidates(sets, runs, config, workspace))
        depths = dict(
            union_all(results)
            .filter("run IS NOT NULL")
            .groupBy("run")
            .max("depth")
            .collect()
        )
        miss_probs = [
            config.miss_chance(depths.get(run, 1)) for run in range(runs.stop)
        ]
        miss_prob = math.prod(miss_probs)
        run_miss_prob = max(miss_probs)
    return union_all(results).select("source", "target").filter("source != target")


def _assign_duplicate_classes(
    docs: DataFrame, config: ChosenPathConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``links``, and the ``doc_key`` of its class's canonical document.

    If ``count_links`` is false, only links to exact duplicates are counted.
    """
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.materialize(_compute_signatures(docs, config))
        duplicate_groups = signatures.filter("tokens IS NOT NULL").groupBy("set_id")
        sets = workspace.materialize(
            duplicate_groups.agg(
                F.first("tokens").alias("tokens"),
                F.count("*").alias("copies"),
                F.min(sort_key).alias("first"),
            )
        )
        candidates = _candidates(sets.select("set_id", "tokens"), config, workspace)
        components = compute_component_labels(candidates, workspace).toDF(
            "set_id", "neighbourhood"
        )
        components = components.join(
            sets.select("set_id", "copies", "first.doc_key"), "set_id"
        )
        members = join_skewed(
            docs.select(doc_key(), sanitized_text().alias("text")),
            components,
            "doc_key",
        ).distinct()
        if count_links:
            links = link_neighbours(members, config.threshold, config.width, workspace)
        else:
            links = connect_neighbours(
                members, config.threshold, config.width, workspace
            ).withColumn("links", F.lit(0))

        labelled = workspace.materialize(
            sets.join(links, "set_id", "left").select(
                "set_id",
                "first",
                F.coalesce("label", "set_id").alias("label"),
                (zero_if_null("links") + F.col("copies") - 1).alias("links"),
            )
        )
        classes = join_skewed(
            labelled.drop("first"),
            labelled.groupBy("label").agg(F.min("first").alias("first")),
            "label",
        )
        canonical_doc = F.coalesce("first", sort_key)
        return materialize(
            join_skewed(signatures, classes, "set_id", "left").select(
                "doc_id",
                canonical_doc["doc_id"].alias("class_id"),
                zero_if_null("links").alias("links"),
                canonical_doc["doc_key"].alias("doc_key"),
            )
        )


def jaccard_join(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, near-duplicate ``class_id`` and number of ``links``.

    Two rows are linked if the Jaccard similarity of their lower-cased word shingles reaches the threshold.
    A class is a connected component, identified by its lowest id. A text shorter than the shingle width
    is a single shingle. Texts that are null or have no words form singleton classes with no links. Repeated
    rows count as exact duplicates, and rows with a null id are matched but never supply a class id.
    """
    return _assign_duplicate_classes(docs, config, count_links=True).drop("doc_key")


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one unmodified row per ``jaccard_join`` class: the one with the lowest id, with nulls last."""
    other_columns = F.to_json(F.col("doc").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_key").orderBy(other_columns)
    )
    deduplicated = (
        docs.select(doc_key(), F.struct("*").alias("doc"))
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    canonical_keys = (
        _assign_duplicate_classes(docs, config, count_links=False)
        .select("doc_key")
        .distinct()
    )
    return deduplicated.join(canonical_keys, "doc_key", "left_semi").select("doc.*")
