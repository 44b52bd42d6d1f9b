"""Entry points for running machine learning jobs on a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from channelmill.learning import (
    forecasting,
    recommending,
    segments,
    spam,
    topics,
    views,
)
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import keeps_result_only, temporary_results
from channelmill.sources.table import save_result


@keeps_result_only
def predict_video_views(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train a view count model and predict views for the held-out videos."""
    dataset = Dataset(spark, folder)
    return views.predict_views(dataset.channels, dataset.videos, model_path)


@keeps_result_only
def forecast_video_views(
    spark: SparkSession, folder: str, cutoff: str = "2024-06-01"
) -> DataFrame:
    """Fit a growth curve on data before the cutoff and forecast each video's views at its next harvest."""
    return forecasting.forecast_views(
        Dataset(spark, folder).lake, datetime.fromisoformat(cutoff)
    )


def classify_spam_comments(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train a spam classifier on moderator labels and score every stored comment."""
    dataset = Dataset(spark, folder)
    return spam.score_comments(dataset.comments, dataset.comment_labels, model_path)


def recommend_channels(
    spark: SparkSession,
    folder: str,
    cutoff: str = "2023-10-01",
    output: str | None = None,
) -> DataFrame:
    """Train a recommender on comments before the cutoff and write the top five new channels per active author."""
    with temporary_results(spark):
        dataset = Dataset(spark, folder)
        cutoff_time = datetime.fromisoformat(cutoff)
        top_channels = recommending.recommend_channels(
            dataset.channels, dataset.videos, dataset.comments, cutoff_time
        )
        return save_result(top_channels, "recommendations", output)


@keeps_result_only
def segment_channels(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Cluster channels into segments by subscriber, view and video counts."""
    return segments.segment_channels(Dataset(spark, folder).channels, count)


def video_topics(spark: SparkSession, folder: str, max_topics: int = 24) -> DataFrame:
    """Fit a topic model on titles and descriptions, and assign each video a topic and its keywords."""
    return topics.assign_video_topics(Dataset(spark, folder).videos, max_topics)
