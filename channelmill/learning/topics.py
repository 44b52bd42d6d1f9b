"""Language-independent topic modelling of video titles and descriptions.

A single video has too few words to cluster well, so its hashed word vector is shifted towards the
words that distinguish its playlist before k-means clustering. Per-cluster word counts then form a
naive Bayes model, stored as a table, which classifies each video by its own words with the topics of
the other videos in its playlist as the prior. Stop words are down-weighted rather than removed.

The ``pool`` column holds the playlist id, or the video id for a video without a playlist.
"""

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.expressions import collect_in_order, with_pushdown_barrier
from channelmill.functions.numbers import zero_if_null
from channelmill.functions.text import words
from channelmill.learning.models import fit_k_means
from channelmill.operators.joins import join_skewed
from channelmill.operators.ranking import top_per_group
from channelmill.session import session_settings
from channelmill.sources.scratch import Scratch, materialize

LEADING_WORDS = 8
# Number of dimensions for the signed feature hashing used in clustering.
DIMENSIONS = 256
# Approximate number of vectors per k-means task. Every iteration reads all of them.
VECTORS_PER_TASK = 1 << 14
# Minimum weight, given to a word that is randomly distributed across playlists. The maximum is about 1.
FILLER_WEIGHT = 0.02
# Clusters whose centroids have at least this cosine similarity are merged into one topic.
SAME_TOPIC_COSINE = 0.55
# A cluster with less than this fraction of the videos is merged into the nearest topic.
SMALLEST_TOPIC = 0.005
# Additive smoothing: each topic's pseudocounts for word occurrences and for playlist votes.
SPARE_USES = 0.5
SPARE_VOTES = 0.02

_URL = r"(?i)https?://\S+"


def _compute_word_weights(tokenized: DataFrame) -> DataFrame:
    """Compute each word's ``weight`` from how far its pool count is below chance. This replaces a stop word list."""
    size_buckets = (
        tokenized.groupBy("pool")
        .count()
        .groupBy(F.floor(2 * F.log2("count")))
        .agg(F.count("*").alias("pools"), F.avg("count").alias("size"))
        .collect()
    )
    video_count = max(sum(row.pools * row.size for row in size_buckets), 1)
    absence_prob = F.greatest(1 - F.col("videos") / video_count, F.lit(0.0))
    expected_pools = sum(
        (row.pools * (1 - absence_prob**row.size) for row in size_buckets), F.lit(0.0)
    )
    shortfall = F.greatest(expected_pools - F.col("pools"), F.lit(0.0)) / (
        expected_pools + 1
    )
    occurrences = tokenized.select("pool", F.explode("words").alias("word"))
    counts = occurrences.groupBy("word").agg(
        F.count("*").alias("videos"), F.count_distinct("pool").alias("pools")
    )
    return counts.select(
        "word", (FILLER_WEIGHT + F.tanh(3 * shortfall) ** 2).alias("weight")
    )


def _collect_map(key: str, value: Column | str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def _build_feature_vectors(video_words: DataFrame, scratch: Scratch) -> DataFrame:
    """Build ``features`` for each video with words: the L2-normalised sum of its unit vector and its pool's z-score.

    The z-score grows with the pool's size, and is zero for a pool that is the whole corpus.
    """
    word_hash = F.xxhash64("word")
    by_video = Window.partitionBy("video_id")
    value = (
        F.when(word_hash < 0, -1).otherwise(1)
        * F.col("weight")
        / F.sqrt(F.sum(F.col("weight") ** 2).over(by_video))
    )
    dim = F.pmod(word_hash, F.lit(DIMENSIONS)).cast("int").alias("place")
    hashed_words = video_words.select("video_id", "pool", dim, value.alias("value"))
    entries = scratch.materialize(
        hashed_words.groupBy("video_id", "pool", "place").agg(
            F.sum("value").alias("value")
        )
    )
    video_vectors = entries.groupBy("video_id", "pool").agg(
        _collect_map("place", "value").alias("own")
    )
    pool_vectors = entries.groupBy("pool", "place").agg(F.sum("value").alias("value"))
    pool_vectors = pool_vectors.groupBy("pool").agg(
        _collect_map("place", "value").alias("pooled")
    )
    pool_vectors = pool_vectors.join(video_vectors.groupBy("pool").count(), "pool")
    sums = dict(entries.groupBy("place").sum("value").collect())
    video_count = video_vectors.count()
    mean_vector = F.lit([sums.get(dim, 0.0) / video_count for dim in range(DIMENSIONS)])

    def compute_feature(mean: Column, dim: Column) -> Column:
        z_score = (
            zero_if_null(F.try_element_at("pooled", dim)) - F.col("count") * mean
        ) / F.sqrt("count")
        return zero_if_null(F.try_element_at("own", dim)) + z_score

    norm = F.sqrt(F.aggregate("vector", F.lit(1e-12), lambda acc, x: acc + x * x))
    unit_vector = F.transform("vector", lambda x: (x / F.col("length")).cast("float"))
    return (
        join_skewed(video_vectors, pool_vectors, "pool")
        .select(
            "video_id",
            with_pushdown_barrier(F.transform(mean_vector, compute_feature)).alias(
                "vector"
            ),
        )
        .withColumn("length", with_pushdown_barrier(norm))
        .select("video_id", array_to_vector(unit_vector).alias("features"))
    )


def _merge_clusters_into_topics(
    centroids: list[np.ndarray], sizes: list[int]
) -> list[int]:
    """Map each cluster to a topic id, assigned largest first. K-means splits a topic when k is too high."""
    centroids = [
        centroid / max(np.linalg.norm(centroid), 1e-12) for centroid in centroids
    ]
    cluster_to_topic = [0] * len(centroids)
    representatives = []
    for cluster in sorted(np.flatnonzero(sizes), key=lambda index: -sizes[index]):
        similarities = [
            centroids[cluster] @ centroids[representative]
            for representative in representatives
        ]
        if similarities and (
            max(similarities) >= SAME_TOPIC_COSINE
            or sizes[cluster] < SMALLEST_TOPIC * sum(sizes)
        ):
            cluster_to_topic[cluster] = int(np.argmax(similarities))
        else:
            cluster_to_topic[cluster] = len(representatives)
            representatives.append(cluster)
    return cluster_to_topic


def _cluster_videos(
    vectors: DataFrame, max_topics: int, max_iterations: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return each video's k-means ``topic`` and the topic count. Partition count scales to keep task size bounded."""
    spark = vectors.sparkSession
    vectors = scratch.materialize(
        vectors.sortWithinPartitions("video_id"),
        maxRecordsPerFile=str(VECTORS_PER_TASK),
    )
    num_partitions = max(
        math.ceil(vectors.count() / VECTORS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    with session_settings(
        spark, {"spark.sql.files.minPartitionNum": str(num_partitions)}
    ):
        model = fit_k_means(vectors, max_topics, max_iterations, tolerance=0.02)
        cluster_to_topic = _merge_clusters_into_topics(
            model.clusterCenters(), model.summary.clusterSizes
        )
    topic = F.get(F.lit(cluster_to_topic), "prediction").alias("topic")
    return model.transform(vectors).select("video_id", topic), max(cluster_to_topic) + 1


def _compute_topic_word_probabilities(
    video_words: DataFrame, clustered: DataFrame, num_topics: int, scratch: Scratch
) -> DataFrame:
    """Return each ``word`` with its ``weight`` and, in ``shares``, the smoothed P(word | topic) for every topic."""
    smoothed_counts = (
        F.count_if(F.col("topic") == topic) + SPARE_USES for topic in range(num_topics)
    )
    counts = (
        video_words.join(clustered, "video_id")
        .groupBy("word", "weight")
        .agg(F.array(*smoothed_counts).alias("uses"))
    )
    counts, totals = scratch.measure(
        counts,
        **{str(topic): F.sum(F.col("uses")[topic]) for topic in range(num_topics)}
    )
    probabilities = F.array(
        *(F.col("uses")[topic] / totals[str(topic)] for topic in range(num_topics))
    )
    return counts.select("word", "weight", probabilities.alias("shares"))


def _get_top_topic_words(model: DataFrame) -> DataFrame:
    """Return each ``topic`` with its ``topic_words``: those frequent in it and rarer in other topics."""
    mean_prob = F.aggregate("shares", F.lit(0.0), lambda acc, x: acc + x) / F.size(
        "shares"
    )
    word_probs = model.select(
        "word",
        "weight",
        mean_prob.alias("usual"),
        F.posexplode("shares").alias("topic", "share"),
    )
    relevance = (
        F.col("weight") * F.col("share") * F.log1p(F.col("share") / F.col("usual"))
    )
    top_words = top_per_group(
        word_probs, ["topic"], [relevance.desc(), "word"], LEADING_WORDS
    ).groupBy("topic")
    return top_words.agg(
        F.array_join(collect_in_order("place", F.col("word")), " ").alias("topic_words")
    )


def _compute_log_likelihoods(
    tokenized: DataFrame, model: DataFrame, num_topics: int
) -> DataFrame:
    """Compute the weighted log-likelihood of each video's words under each topic, or null if it has no words."""
    word_probs = join_skewed(
        tokenized.withColumn("word", F.explode_outer("words")), model, "word", "left"
    )
    # Normalise by the video's maximum word weight, so its words determine the topic even if all have low weights.
    sums = (
        F.sum(F.col("weight") * F.log(F.col("shares")[topic])) / F.max("weight")
        for topic in range(num_topics)
    )
    return word_probs.groupBy("video_id", "pool").agg(
        F.when(F.count("word") > 0, F.array(*sums)).alias("evidence")
    )


def _select_best_topics(videos: DataFrame, num_topics: int) -> DataFrame:
    """Return each video's most probable ``topic`` and its posterior, given its ``evidence`` and its pool's votes."""
    pool_votes = (
        videos.dropna(subset=["evidence"])
        .groupBy(
            "pool",
            (F.array_position("evidence", F.array_max("evidence")) - 1)
            .cast("int")
            .alias("topic"),
        )
        .count()
        .groupBy("pool")
        .agg(_collect_map("topic", "count").alias("votes"))
    )

    def add_log_prior(log_likelihood: Column, topic: Column) -> Column:
        log_prior = F.log(zero_if_null(F.try_element_at("votes", topic)) + SPARE_VOTES)
        return F.struct(
            (log_likelihood + log_prior).alias("score"), topic.alias("topic")
        )

    scores = F.transform(
        F.coalesce(
            "evidence", F.when(F.col("votes").isNotNull(), F.lit([0.0] * num_topics))
        ),
        add_log_prior,
    )
    normaliser = F.aggregate(
        "scores",
        F.lit(0.0),
        lambda acc, x: acc + F.exp(x["score"] - F.col("best.score")),
    )
    return (
        join_skewed(videos, pool_votes, "pool", "left")
        .withColumn("scores", scores)
        .withColumn("best", F.array_max("scores"))
        .select("video_id", "best.topic", (1 / normaliser).alias("topic_share"))
    )


def assign_video_topics(
    videos: DataFrame, max_topics: int = 24, max_iterations: int = 100
) -> DataFrame:
    """Return each video's main ``topic``, its probability as ``topic_share``, and the ``topic_words``.

    All three are null only if neither the video nor its playlist has any words.
    """
    text = F.regexp_replace(
        F.concat_ws(" ", "video_name", "video_description"), _URL, " "
    )
    pool = F.coalesce("playlist_id", "video_id").alias("pool")
    with Scratch(videos.sparkSession) as scratch:
        tokenized = scratch.materialize(
            videos.select(
                "video_id", pool, F.array_distinct(words(text)).alias("words")
            )
        )
        video_words = tokenized.select(
            "video_id", "pool", F.explode("words").alias("word")
        )
        video_words = scratch.materialize(
            join_skewed(video_words, _compute_word_weights(tokenized), "word")
        )
        if video_words.isEmpty():
            null_columns = (
                "int(NULL) AS topic",
                "double(NULL) AS topic_share",
                "string(NULL) AS topic_words",
            )
            return videos.selectExpr("video_id", *null_columns)

        clustered, num_topics = _cluster_videos(
            _build_feature_vectors(video_words, scratch),
            max_topics,
            max_iterations,
            scratch,
        )
        model = _compute_topic_word_probabilities(
            video_words, clustered, num_topics, scratch
        )
        best_topics = _select_best_topics(
            scratch.materialize(_compute_log_likelihoods(tokenized, model, num_topics)),
            num_topics,
        )
        with_topic_words = join_skewed(
            best_topics, _get_top_topic_words(model), "topic", "left"
        )
        return materialize(with_topic_words.select(*best_topics.columns, "topic_words"))
