"""Recommend channels by implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008) of all visits.

Channels are bucketed by factor direction. A bucket's centroid, angular radius and maximum norm give an upper
bound on its scores. For each author, the search scans the most promising bucket first, then every bucket whose
upper bound reaches the current k-th best score. The result is identical to scoring all channels.
"""

import math
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.expressions import with_pushdown_barrier
from channelmill.functions.text import has_author
from channelmill.functions.times import timestamp_lit
from channelmill.learning.models import SEED, fit_k_means
from channelmill.llm.arrays import ranges, find_run_offsets
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import union_all
from channelmill.operators.ordered import SlicedGroups
from channelmill.operators.ranking import top_per_group
from channelmill.sources.scratch import materialize
from channelmill.warehouse.relations import (
    parse_comment_timestamps,
    with_channel,
    with_playlist,
)

FACTORS = 40
# Confidence weight of a visited channel relative to an unvisited one (ALS alpha).
CONFIDENCE = 100.0
# L2 regularisation per visit. It is high because most authors have only a few visits.
PENALTY = 50.0
# Minimum number of ALS blocks. Above this, ALS uses one block per input file.
LEAST_BLOCKS = 8
# Approximate number of channels per broadcast block. Each block requires one pass over the authors.
BLOCK_CHANNELS = 1 << 18

_SCORES_AT_ONCE = 1 << 20
# Floating-point tolerances, in radians and relative to the maximum possible score. Both only widen the search.
_ANGLE_SLACK = 1e-6
_SCORE_SLACK = 1e-12


def _visits(
    channels: DataFrame, videos: DataFrame, comments: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return visits: the distinct (author, channel) pairs with a comment before the cutoff."""
    before_cutoff = parse_comment_timestamps(comments.filter(has_author())).filter(
        F.col("written") < timestamp_lit(cutoff)
    )
    per_video = before_cutoff.select("video_id", "comment_author").distinct()
    return (
        with_channel(with_playlist(per_video, videos), channels)
        .select("comment_author", "channel_id")
        .distinct()
    )


def _assign_dense_ids(visits: DataFrame, name: str) -> DataFrame:
    """Count ``visits`` per author or channel and assign each a dense integer ``id`` for ALS."""
    visit_counts = (
        visits.groupBy(name)
        .agg(F.count("*").alias("visits"))
        .withColumn("everyone", F.lit(0))
    )
    numbered = SlicedGroups.by_range(visit_counts, ["everyone"], [name]).look_back(
        totals={"id": F.lit(1)}
    )
    return materialize(numbered.select(name, "visits", F.col("id").cast("int")))


def _factors(visits: DataFrame, iterations: int) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the latent factors of authors (``taste``) and channels (``profile``)."""
    authors = _assign_dense_ids(visits, "comment_author")
    channels = _assign_dense_ids(visits, "channel_id")
    pairs = join_skewed(
        visits, authors.selectExpr("comment_author", "id AS user"), "comment_author"
    )
    pairs = join_skewed(
        pairs, channels.selectExpr("channel_id", "id AS item"), "channel_id"
    )
    ratings = materialize(pairs.select("user", "item", F.lit(1.0).alias("rating")))
    als = ALS(
        rank=FACTORS,
        maxIter=iterations,
        regParam=PENALTY,
        alpha=CONFIDENCE,
        implicitPrefs=True,
        seed=SEED,
    )
    model = als.setNumBlocks(max(LEAST_BLOCKS, len(ratings.inputFiles()))).fit(ratings)
    return (
        materialize(authors.join(model.userFactors.toDF("id", "taste"), "id")),
        materialize(
            channels.join(
                model.itemFactors.toDF("id", "profile"), "id"
            ).sortWithinPartitions("id")
        ),
    )


def _dot(left: Column, right: Column) -> Column:
    return sum(left[i].cast("double") * right[i] for i in range(FACTORS))


def _assign_buckets(channels: DataFrame) -> DataFrame:
    """Cluster the n channels by factor direction into about sqrt(n) buckets, adding a ``bucket`` column."""
    factors = F.col("profile")
    with_norm = channels.withColumn(
        "length", with_pushdown_barrier(F.sqrt(_dot(factors, factors)) + 1e-12)
    )
    normalised = with_norm.withColumn(
        "features", array_to_vector(F.transform(factors, lambda x: x / F.col("length")))
    )
    clustered = fit_k_means(
        normalised, math.isqrt(channels.count()) + 1, tolerance=0.05
    ).transform(normalised)
    return materialize(
        clustered.selectExpr("id", "channel_id", "profile", "prediction AS bucket")
    )


def _build_factor_matrix(
    factors: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an Arrow list array of factors to a matrix, its row norms and its unit row vectors."""
    vectors = factors.flatten().to_numpy().astype(np.float64).reshape(-1, FACTORS)
    norms = np.linalg.norm(vectors, axis=1)
    return vectors, norms, vectors / np.where(norms > 0, norms, 1)[:, None]


def _compute_angles(unit_vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit_vectors @ centroid, -1, 1))


class _BucketIndex:
    """Index for exact maximum inner product search (MIPS) over bucketed channels."""

    def __init__(self, channels: pa.Table):
        channels = channels.sort_by("bucket").combine_chunks().to_batches()[0]
        self._names = channels["channel_id"]
        self._ids = channels["id"].to_numpy()
        self._by_id = np.argsort(self._ids)
        self._profiles, norms, unit_vectors = _build_factor_matrix(channels["profile"])
        self._bounds = find_run_offsets(channels["bucket"].to_numpy())
        starts = self._bounds[:-1]
        self._longest = np.maximum.reduceat(norms, starts)
        self._centres = np.array(
            [
                vec / (np.linalg.norm(vec) or 1)
                for vec in np.add.reduceat(unit_vectors, starts)
            ]
        )
        buckets = np.split(unit_vectors, starts[1:])
        self._radii = [
            _compute_angles(vecs, centroid).max() + _ANGLE_SLACK
            for vecs, centroid in zip(buckets, self._centres)
        ]

    def _ceilings(self, bucket: int, unit_vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on the bucket's scores for each unit-length author vector."""
        min_angles = np.clip(
            _compute_angles(unit_vectors, self._centres[bucket]) - self._radii[bucket],
            0,
            np.pi / 2,
        )
        return self._longest[bucket] * np.cos(min_angles)

    def _visits(self, visited_ids: pa.Array) -> list[np.ndarray]:
        """Return each bucket's visits as a two-row matrix of author and channel indices."""
        ids = visited_ids.flatten().to_numpy()
        authors = visited_ids.value_parent_indices().to_numpy()
        channels = self._by_id.take(
            self._ids.searchsorted(ids, sorter=self._by_id), mode="clip"
        )
        visits = np.vstack([authors, channels]).compress(
            self._ids[channels] == ids, axis=1
        )
        visits = visits.take(np.argsort(visits[1]), axis=1)
        return np.split(visits, visits[1].searchsorted(self._bounds[1:-1]), axis=1)

    def search(self, batch: pa.RecordBatch, count: int) -> pa.RecordBatch:
        """Return the top ``count`` unvisited channels for each author, breaking ties by lowest ID."""
        author_factors, norms, unit_vectors = _build_factor_matrix(batch["taste"])
        visits = self._visits(batch["known"])
        tol = norms * self._longest.max() * _SCORE_SLACK
        # Column 0 holds the lowest of each author's current top-k scores.
        top_k = np.full((len(batch), count), -np.inf)
        candidates = []

        def score_bucket(bucket: int, author_indices: np.ndarray) -> None:
            start, end = self._bounds[bucket : bucket + 2]
            chunk_size = _SCORES_AT_ONCE // (end - start) + 1
            for authors in (
                author_indices[i : i + chunk_size]
                for i in range(0, len(author_indices), chunk_size)
            ):
                scores = author_factors[authors] @ self._profiles[start:end].T
                visitors, visited = visits[bucket].compress(
                    np.isin(visits[bucket][0], authors), axis=1
                )
                scores[authors.searchsorted(visitors), visited - start] = -np.inf
                has_candidates = scores.max(axis=1) >= top_k[authors, 0] - tol[authors]
                authors = authors[has_candidates]
                scores = scores[has_candidates]
                top_k[authors] = np.partition(
                    np.hstack([top_k[authors], scores]), -count
                )[:, -count:]
                rows, columns = np.nonzero(
                    (scores >= top_k[authors, :1] - tol[authors, None])
                    & (scores > -np.inf)
                )
                candidates.append(
                    (authors[rows], start + columns, scores[rows, columns])
                )

        initial_buckets = (unit_vectors @ self._centres.T * self._longest).argmax(
            axis=1
        )
        for bucket in np.unique(initial_buckets):
            score_bucket(bucket, np.flatnonzero(initial_buckets == bucket))
        for bucket in np.argsort(-self._longest):
            can_improve = (
                norms * self._ceilings(bucket, unit_vectors) >= top_k[:, 0] - tol
            )
            score_bucket(
                bucket, np.flatnonzero(can_improve & (initial_buckets != bucket))
            )

        authors, channels, scores = map(np.concatenate, zip(*candidates))
        meets_threshold = scores >= top_k[authors, 0] - tol[authors]
        authors, channels = authors[meets_threshold], channels[meets_threshold]
        # Matrix product rounding depends on shape. Rescore factor by factor so scores are independent of batching.
        scores = sum(
            author_factors[authors, i] * self._profiles[channels, i]
            for i in range(FACTORS)
        )
        order = np.lexsort((self._ids[channels], -scores, authors))
        top_idx = order[ranges(0, np.bincount(authors)) < count]
        columns = [
            batch["comment_author"].take(authors[top_idx]),
            self._names.take(channels[top_idx]),
            scores[top_idx],
        ]
        return pa.record_batch(columns, ["comment_author", "channel_id", "score"])


def _search_block(authors: DataFrame, channels: pa.Table, count: int) -> DataFrame:
    """Broadcast one block of channels and find each author's top ``count`` matches in a single pass."""
    broadcast_channels = authors.sparkSession.sparkContext.broadcast(
        channels.combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _BucketIndex(broadcast_channels.value)
        return (index.search(batch, count) for batch in filter(len, batches))

    return authors.mapInArrow(
        search_partition, "comment_author string, channel_id string, score double"
    )


def recommend_channels(
    channels: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
    cutoff: datetime,
    count: int = 5,
    iterations: int = 8,
) -> DataFrame:
    """Recommend the top unvisited channels to authors who commented on at least two channels before the cutoff."""
    visits = materialize(_visits(channels, videos, comments, cutoff))
    if count < 1 or visits.isEmpty():
        return visits.selectExpr(
            "comment_author", "1 AS place", "channel_id", "0D AS score"
        )
    authors, channel_factors = _factors(visits, iterations)
    bucketed = _assign_buckets(channel_factors)

    visited = join_skewed(visits, bucketed.select("channel_id", "id"), "channel_id")
    visited = visited.groupBy("comment_author").agg(F.collect_list("id").alias("known"))
    active = materialize(
        authors.filter("visits > 1")
        .select("comment_author", "taste")
        .join(visited, "comment_author")
    )
    num_blocks = math.ceil(bucketed.count() / BLOCK_CHANNELS)
    tables = (
        bucketed.filter(F.col("id") % num_blocks == block).toArrow()
        for block in range(num_blocks)
    )
    candidates = union_all(
        materialize(_search_block(active, table, count)) for table in tables
    )
    recommendations = top_per_group(
        candidates, ["comment_author"], [F.desc("score"), "channel_id"], count
    )
    return recommendations.select("comment_author", "place", "channel_id", "score")
