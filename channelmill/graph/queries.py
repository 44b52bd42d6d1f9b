"""Graph queries over the warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.graph import networks
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import keeps_result_only


def channel_link_rank(
    spark: SparkSession, folder: str, iterations: int = 20
) -> DataFrame:
    """Compute each channel's PageRank from the links in video descriptions."""
    dataset = Dataset(spark, folder)
    return networks.compute_link_rank(dataset.channels, dataset.videos, iterations)


def channel_link_distance(
    spark: SparkSession, folder: str, starts: int = 10
) -> DataFrame:
    """Find channels reachable by links from the most subscribed channels, to guide future harvests."""
    dataset = Dataset(spark, folder)
    return networks.compute_link_distance(dataset.channels, dataset.videos, starts)


@keeps_result_only
def comment_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of accounts connected by posting the same long comments."""
    return networks.find_comment_rings(Dataset(spark, folder).comments)


@keeps_result_only
def channel_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect channel communities based on shared commenters and channel links."""
    dataset = Dataset(spark, folder)
    return networks.detect_channel_communities(
        dataset.channels, dataset.videos, dataset.comments
    )
