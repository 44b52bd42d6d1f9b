"""Cluster channels by subscriber, view and video counts."""

import math
from itertools import count

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.learning.models import fit_k_means, warn_if_not_converged
from channelmill.sources.scratch import materialize

FEATURE_COLUMNS = ("subscribers", "views", "total_videos")
# Clustering has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005

Point = list[float]


def _standardise_features(channels: DataFrame) -> DataFrame:
    """Log-transform and standardise the features of channels with all three counters. Constant features become 0."""
    valid_channels = channels.filter(
        " AND ".join(f"{name} >= 0" for name in FEATURE_COLUMNS)
    )
    features = valid_channels.select(
        "channel_id", *(F.log1p(name).alias(name) for name in FEATURE_COLUMNS)
    )
    stats = features.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURE_COLUMNS
        )
    ).first()
    for name, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, stats):
        features = features.withColumn(
            name, (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        )
    return features


def _distances_to_centroids(centroids: list[Point]) -> Column:
    return F.array(
        *(
            F.sqrt(
                sum(
                    (F.col(name) - coord) ** 2
                    for name, coord in zip(FEATURE_COLUMNS, centroid)
                )
            )
            for centroid in centroids
        )
    )


def _assign_nearest_centroid(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the index of the nearest centroid (``nearest``) and the Euclidean distance to it (``gap``)."""
    min_distance = F.array_min("gaps")
    return points.withColumn("gaps", _distances_to_centroids(centroids)).withColumns(
        {
            "nearest": (F.array_position("gaps", min_distance) - 1).cast("int"),
            "gap": min_distance,
        }
    )


def _repair_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int, max_iterations: int
) -> tuple[list[Point], list[Point]]:
    """Return the centroids and means of ``num_segments`` non-empty clusters, at most one per distinct point.

    One iteration usually confirms the centroids. K-means can return too few, mostly when many channels
    are similar; the point farthest from its centroid then seeds a new cluster and iteration continues.
    """
    for iteration in count(1):
        clusters = sorted(
            _assign_nearest_centroid(points, centroids)
            .groupBy("nearest")
            .agg(
                F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
                F.max(F.struct("gap", F.array(*FEATURE_COLUMNS))).alias("outlier"),
            )
            .collect()
        )
        centroids, means = [centroids[cluster.nearest] for cluster in clusters], [
            cluster.mean for cluster in clusters
        ]
        max_distance, farthest_point = max(cluster.outlier for cluster in clusters)
        if len(centroids) < num_segments and max_distance > 0:
            centroids.append(farthest_point)
        elif (
            iteration < max_iterations
            and max(map(math.dist, centroids, means)) > 2 * TOLERANCE
        ):
            centroids = means
        else:
            warn_if_not_converged("The segmentation", iteration, max_iterations)
            return centroids, means


def segment_channels(
    channels: DataFrame, num_segments: int = 5, max_iterations: int = 200
) -> DataFrame:
    """Return each channel's k-means ``segment``, numbered by ascending subscribers, and distance to its mean."""
    points = materialize(_standardise_features(channels))
    if points.isEmpty():
        return points.select(
            "channel_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )
    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(points)
    model = fit_k_means(vectors, num_segments, max_iterations, TOLERANCE)
    centroids, means = _repair_empty_clusters(
        points,
        [centroid.tolist() for centroid in model.clusterCenters()],
        num_segments,
        max_iterations,
    )
    segment_ids = F.lit([sorted(means).index(mean) for mean in means])
    nearest = F.col("nearest")
    return _assign_nearest_centroid(points, centroids).select(
        "channel_id",
        segment_ids[nearest].alias("segment"),
        _distances_to_centroids(means)[nearest].alias("distance"),
    )
