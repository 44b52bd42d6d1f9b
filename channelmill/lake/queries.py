"""Entry points for querying the lake in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.lake import history, snapshots, validation
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import keeps_result_only, temporary_results
from channelmill.sources.table import save_result


def validate_lake_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find lake values that violate 32-bit integer, text length or non-null ID constraints."""
    return validation.find_invalid_values(Dataset(spark, folder).lake)


def video_snapshots(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a typed history of every video at every harvest."""
    return save_result(
        snapshots.video_history(Dataset(spark, folder).lake_outline),
        "video_history",
        output,
    )


def channel_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each channel's name, description and playlist."""
    with temporary_results(spark):
        return save_result(
            history.build_channel_versions(Dataset(spark, folder).lake),
            "channel_history",
            output,
        )


@keeps_result_only
def channel_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's change in subscribers, views and videos between consecutive harvests."""
    return history.compute_channel_growth(Dataset(spark, folder).lake)


def trending_videos(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top videos by views gained per day between their last two harvests."""
    return history.get_trending_videos(Dataset(spark, folder).lake, count)


@keeps_result_only
def video_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect videos that were added, dropped or retitled between consecutive harvests of a channel."""
    return history.detect_video_changes(Dataset(spark, folder).lake)


@keeps_result_only
def comment_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect edits to comment text across the warehouse and later harvests."""
    dataset = Dataset(spark, folder)
    return history.detect_comment_edits(dataset.lake, dataset.comments)


@keeps_result_only
def subscribers_at_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video with its channel's last known subscriber count as of the publish time."""
    return history.get_subscribers_at_upload(Dataset(spark, folder).lake)
