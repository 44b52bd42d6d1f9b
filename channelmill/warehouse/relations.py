"""Joins and aggregations across the warehouse tables.

A video belongs to every channel that has its ``playlist_id``: none, one or several. A comment
belongs to the channels of its video. To limit skew, jobs pre-aggregate by video or playlist, so
that a hot video or channel contributes a single row to the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.expressions import with_pushdown_barrier
from channelmill.functions.numbers import zero_if_null
from channelmill.functions.text import has_author
from channelmill.functions.times import parse_publish_time
from channelmill.operators.joins import join_skewed


def dated_videos(videos: DataFrame) -> DataFrame:
    """Parse the publish time into ``published`` and drop videos without a valid timestamp."""
    return videos.withColumn(
        "published", with_pushdown_barrier(parse_publish_time("published_at"))
    ).filter("published IS NOT NULL")


def parse_comment_timestamps(comments: DataFrame) -> DataFrame:
    """Parse the publish time into ``written`` and drop comments without a valid timestamp."""
    publish_time = with_pushdown_barrier(parse_publish_time("comment_published_date"))
    return comments.withColumn("written", publish_time).filter("written IS NOT NULL")


def with_channel(df: DataFrame, channels: DataFrame, *columns: str) -> DataFrame:
    """Join to channels on ``playlist_id``, adding ``channel_id`` and ``columns`` for each matching channel."""
    return join_skewed(
        df, channels.select("playlist_id", "channel_id", *columns), "playlist_id"
    )


def with_playlist(df: DataFrame, videos: DataFrame) -> DataFrame:
    """Add the ``playlist_id`` of each row's video. Rows with no matching video are dropped."""
    return join_skewed(df, videos.select("video_id", "playlist_id"), "video_id")


def comments_held(comments: DataFrame) -> DataFrame:
    """Count the stored comments per ``video_id``."""
    return comments.groupBy("video_id").agg(F.count("*").alias("comments_held"))


def with_stored_comment_count(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Add each video's stored comment count, defaulting to 0."""
    joined = videos.join(comments_held(comments), "video_id", "left")
    return joined.withColumn("comments_held", zero_if_null("comments_held"))


def aggregate_playlist_commenters(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Count comments (``comment_count``) and videos commented on (``video_count``) per playlist and author."""
    per_video = (
        comments.filter(has_author()).groupBy("video_id", "comment_author").count()
    )
    return (
        with_playlist(per_video, videos)
        .groupBy("playlist_id", "comment_author")
        .agg(F.sum("count").alias("comment_count"), F.count("*").alias("video_count"))
    )


def aggregate_channel_commenters(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the ``comment_count`` per channel and comment author."""
    commenters = with_channel(aggregate_playlist_commenters(videos, comments), channels)
    return commenters.select("channel_id", "comment_author", "comment_count")
