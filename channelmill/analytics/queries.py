"""Entry points that run analytics queries against the warehouse in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from channelmill.analytics import audiences, channels, comments, sketches, videos, words
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import keeps_result_only
from channelmill.sources.table import save_result

SEARCH_QUERIES = (
    "bread recipe",
    "guitar chord",
    "easy garden",
    "laptop battery sensor",
)


def channel_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per channel with its video and comment metrics."""
    dataset = Dataset(spark, folder)
    return channels.summarize_channels(
        dataset.channels, dataset.videos, dataset.comments
    )


def top_videos_per_channel(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return each channel's most viewed videos with their share of its total video views."""
    dataset = Dataset(spark, folder)
    return channels.get_top_videos(dataset.channels, dataset.videos, count)


def channels_active_in_year(
    spark: SparkSession, folder: str, year: int = 2022
) -> DataFrame:
    """Return one row per channel that published in ``year``, with its first and last publish times that year."""
    dataset = Dataset(spark, folder)
    return channels.get_channels_active_in_year(dataset.channels, dataset.videos, year)


def publishing_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up uploads, views, likes and duration by channel, year and month, with subtotals and a grand total."""
    dataset = Dataset(spark, folder)
    return channels.compute_publishing_rollup(dataset.channels, dataset.videos)


@keeps_result_only
def upload_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's upload gaps and longest streak of consecutive active months."""
    dataset = Dataset(spark, folder)
    return channels.compute_upload_cadence(dataset.channels, dataset.videos)


@keeps_result_only
def duration_band_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute view, like and comment metrics by duration band and caption status."""
    dataset = Dataset(spark, folder)
    return videos.compute_engagement_by_length(dataset.videos, dataset.comments)


@keeps_result_only
def comment_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the delay between each video's publication and its comments."""
    dataset = Dataset(spark, folder)
    return videos.compute_comment_latency(dataset.videos, dataset.comments)


def search_videos(
    spark: SparkSession,
    folder: str,
    searches: Sequence[str] = SEARCH_QUERIES,
    count: int = 10,
) -> DataFrame:
    """Search video titles and descriptions and return the top matches for each query."""
    return words.search(Dataset(spark, folder).videos, searches, count)


def hashtag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly usage of each hashtag, with the month-over-month change."""
    return words.compute_hashtag_trends(Dataset(spark, folder).videos)


@keeps_result_only
def channel_keywords(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return each channel's top title keywords by TF-IDF."""
    dataset = Dataset(spark, folder)
    return words.extract_channel_keywords(dataset.channels, dataset.videos, count)


def comment_bursts(
    spark: SparkSession, folder: str, quiet_minutes: int = 30
) -> DataFrame:
    """Sessionize each video's comments into bursts separated by more than ``quiet_minutes`` of inactivity."""
    return comments.detect_comment_bursts(
        Dataset(spark, folder).comments, quiet_minutes
    )


def channel_comment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily comments per channel, with a rolling seven-day total and a running total."""
    dataset = Dataset(spark, folder)
    return comments.compute_daily_trend(
        dataset.channels, dataset.videos, dataset.comments
    )


@keeps_result_only
def pasted_comments(spark: SparkSession, folder: str, min_videos: int = 3) -> DataFrame:
    """Find likely spam campaigns: the same long comment posted on at least ``min_videos`` videos."""
    return comments.find_copy_pasted_comments(
        Dataset(spark, folder).comments, min_videos
    )


def top_commenters_per_channel(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return each channel's most active commenters."""
    dataset = Dataset(spark, folder)
    return audiences.get_top_commenters(
        dataset.channels, dataset.videos, dataset.comments, count
    )


def commenter_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly cohort retention, grouping authors by the month of their first comment."""
    return audiences.retention(Dataset(spark, folder).comments)


@keeps_result_only
def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return channel pairs with at least three shared commenters and a Jaccard similarity of at least 0.05."""
    dataset = Dataset(spark, folder)
    return audiences.compute_audience_overlap(
        dataset.channels, dataset.videos, dataset.comments
    )


def approx_channel_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct commenters per channel."""
    dataset = Dataset(spark, folder)
    return sketches.estimate_channel_audience(
        dataset.channels, dataset.videos, dataset.comments
    )


def approx_rolling_audience(
    spark: SparkSession, folder: str, summaries: str | None = None
) -> DataFrame:
    """Write mergeable daily sketches and use them to estimate daily and 28-day active commenters."""
    daily_sketches = save_result(
        sketches.build_daily_sketches(Dataset(spark, folder).comments),
        "daily_audience",
        summaries,
    )
    return sketches.estimate_rolling_audience(daily_sketches, days=28)


def approx_video_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of views, likes and duration for each publish year."""
    return sketches.estimate_video_percentiles(Dataset(spark, folder).videos)


def approx_frequent_commenters(
    spark: SparkSession, folder: str, min_share: float = 0.002
) -> DataFrame:
    """Find authors who account for at least ``min_share`` of all comments that have an author."""
    return sketches.find_frequent_commenters(Dataset(spark, folder).comments, min_share)
