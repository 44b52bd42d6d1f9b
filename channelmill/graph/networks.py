"""Graphs built from warehouse tables: channel links, shared commenters and comment rings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.analytics.comments import find_duplicate_comment_candidates
from channelmill.functions.text import has_author, extract_linked_channel_ids
from channelmill.graph.algorithms import (
    connected_components,
    compute_shortest_distances,
    page_rank,
)
from channelmill.graph.modularity import louvain
from channelmill.operators.joins import join_skewed
from channelmill.sources.scratch import Scratch
from channelmill.warehouse.relations import aggregate_channel_commenters, with_channel


def build_channel_link_edges(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Build one edge from each channel to every other stored channel linked in its video descriptions."""
    links = videos.select(
        "playlist_id",
        F.explode(extract_linked_channel_ids(F.col("video_description"))).alias(
            "target"
        ),
    )
    channel_ids = channels.select(F.col("channel_id").alias("target"))
    matched_links = join_skewed(links.distinct(), channel_ids, "target", "left_semi")
    return (
        with_channel(matched_links, channels)
        .select(F.col("channel_id").alias("source"), "target")
        .filter("source != target")
    )


def compute_link_rank(
    channels: DataFrame, videos: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each channel's PageRank, in-degree and out-degree in the ``build_channel_link_edges`` graph."""
    ranks = page_rank(
        channels.select("channel_id"),
        build_channel_link_edges(channels, videos),
        iterations,
        damping,
    )
    return ranks.withColumnRenamed("node", "channel_id")


def compute_link_distance(
    channels: DataFrame, videos: DataFrame, top_n: int = 10
) -> DataFrame:
    """Compute the hop count to each channel reachable by links from the ``top_n`` most subscribed channels."""
    top_channels = (
        channels.orderBy(F.desc_nulls_last("subscribers"), "channel_id")
        .limit(top_n)
        .select("channel_id")
    )
    return compute_shortest_distances(
        top_channels, build_channel_link_edges(channels, videos)
    ).toDF("channel_id", "hops", "start_channel_id")


def find_comment_rings(comments: DataFrame) -> DataFrame:
    """Find groups of authors connected, directly or transitively, by posting the same long comment.

    Each author of a text is linked only to that text's lexicographically smallest author. This yields
    the same connected components as linking all pairs, with one edge per author.
    """
    with Scratch(comments.sparkSession) as scratch:
        candidates = find_duplicate_comment_candidates(
            comments.filter(has_author()), copies=2
        )
        text_authors = scratch.materialize(
            candidates.select(
                "plain_text", F.col("comment_author").alias("source")
            ).distinct()
        )
        min_authors = text_authors.groupBy("plain_text").agg(
            F.min("source").alias("target")
        )
        edges = (
            join_skewed(text_authors, min_authors, "plain_text")
            .filter("source != target")
            .drop("plain_text")
        )
        return connected_components(edges).toDF(
            "comment_author", "ring_id", "ring_size"
        )


def build_audience_edges(commenters: DataFrame) -> DataFrame:
    """Build bipartite author-to-channel edges from the output of ``aggregate_channel_commenters``.

    An author node connects all of that author's channels with one edge per channel. Authors who
    commented on only one channel add no connections and are excluded.
    """
    multi_channel_authors = (
        commenters.groupBy("comment_author").count().filter("count > 1")
    )
    return join_skewed(commenters, multi_channel_authors, "comment_author").select(
        _node_id("author", "comment_author").alias("source"),
        _node_id("channel", "channel_id").alias("target"),
    )


def _node_id(node_type: str, column: str) -> Column:
    return F.xxhash64(F.lit(node_type), column)


def detect_channel_communities(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return each channel's Louvain community, identified by its smallest channel ID, and the community size.

    Nodes are channels and authors. Channel links and author-to-channel edges have equal weight.
    A channel with no edges forms a singleton community.
    """
    with Scratch(channels.sparkSession) as scratch:
        commenters = scratch.materialize(
            aggregate_channel_commenters(channels, videos, comments)
        )
        link_edges = build_channel_link_edges(channels, videos).select(
            *(_node_id("channel", endpoint) for endpoint in ("source", "target"))
        )
        labels = louvain(
            build_audience_edges(commenters)
            .union(link_edges)
            .withColumn("weight", F.lit(1.0))
        )
    assignments = channels.select(
        "channel_id", _node_id("channel", "channel_id").alias("node")
    ).join(labels, "node", "left")
    assignments = assignments.select(
        "channel_id", F.coalesce("label", "node").alias("label")
    )
    communities = assignments.groupBy("label").agg(
        F.min("channel_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return join_skewed(assignments, communities, "label").drop("label")
