"""Audience analytics. Authors are identified by a non-null, non-empty display name."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.text import has_author
from channelmill.functions.times import month_number, month_of, parse_publish_time
from channelmill.operators.overlap import find_similar_sets
from channelmill.operators.ranking import top_per_group
from channelmill.warehouse.relations import (
    aggregate_channel_commenters,
    aggregate_playlist_commenters,
    with_channel,
)


def get_top_commenters(
    channels: DataFrame, videos: DataFrame, comments: DataFrame, count: int = 10
) -> DataFrame:
    """Return each channel's top authors, ranked by comment count, then by distinct videos commented on."""
    order_by = [F.desc("comment_count"), F.desc("video_count"), "comment_author"]
    top_commenters = top_per_group(
        aggregate_playlist_commenters(videos, comments),
        ["playlist_id"],
        order_by,
        count,
    )
    return with_channel(top_commenters, channels).select(
        "channel_id", "place", "comment_author", "comment_count", "video_count"
    )


def retention(comments: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping authors by the month of their first comment.

    Each author's distinct months are collected in a single aggregation. The set size is bounded
    by the number of months in the data.
    """
    month = month_of(parse_publish_time("comment_published_date"))
    authors = (
        comments.filter(has_author())
        .groupBy("comment_author")
        .agg(F.collect_set(month).alias("months"))
    )
    activity = authors.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    months_later = month_number(F.col("month")) - month_number(F.col("cohort_month"))
    return (
        activity.groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("active_authors"))
        .withColumn(
            "cohort_size",
            F.max("active_authors").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_authors") / F.col("cohort_size"))
    )


def compute_audience_overlap(
    channels: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
    min_shared: int = 3,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return the channel pairs that meet both the shared-author and Jaccard similarity thresholds."""
    audiences = aggregate_channel_commenters(channels, videos, comments).select(
        F.col("channel_id").alias("owner"), F.col("comment_author").alias("member")
    )
    return find_similar_sets(audiences, min_shared, min_jaccard).toDF(
        "channel_a", "channel_b", "shared_authors", "jaccard"
    )
