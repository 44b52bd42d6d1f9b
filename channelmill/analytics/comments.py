"""Comment analytics: burst detection, daily trends and duplicate text detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.expressions import with_pushdown_barrier
from channelmill.functions.text import author, plain_text
from channelmill.functions.times import (
    MINUTE,
    day_of,
    floor_time,
    to_micros,
    parse_publish_time,
)
from channelmill.operators.joins import join_skewed
from channelmill.sources.scratch import materialize
from channelmill.warehouse.relations import (
    parse_comment_timestamps,
    with_channel,
    with_playlist,
)

# Minimum length for duplicate detection. Shorter comments, such as "great video", repeat by chance.
LONG_COMMENT_CHARACTERS = 30


def detect_comment_bursts(comments: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Sessionize each video's comments into bursts of two or more with no gap above ``quiet_minutes``.

    Comments are pre-aggregated into time buckets as wide as the inactivity gap. A bucket cannot
    span two bursts, so the window only needs one row per video and bucket.
    """
    max_gap = quiet_minutes * MINUTE
    bucketed_comments = parse_comment_timestamps(
        comments.filter("video_id IS NOT NULL")
    ).select(
        "video_id",
        "written",
        author().alias("author"),
        floor_time(F.col("written"), max_gap).alias("cell"),
    )
    video_window = Window.partitionBy("video_id").orderBy("cell")
    burst_window = Window.partitionBy("video_id", "burst")
    gap = to_micros(F.col("first")) - to_micros(F.lag("last").over(video_window))
    burst_metrics = {
        "burst_start": F.min("first").over(burst_window),
        "burst_end": F.max("last").over(burst_window),
        "comment_count": F.sum("comments").over(burst_window),
    }
    burst_buckets = (
        bucketed_comments.groupBy("video_id", "cell")
        .agg(
            F.min("written").alias("first"),
            F.max("written").alias("last"),
            F.count("*").alias("comments"),
        )
        .withColumn("opens", gap > max_gap)
        .withColumn("burst", F.count_if("opens").over(video_window))
        .withColumns(burst_metrics)
        .filter(F.col("comment_count") >= 2)
    )
    return (
        join_skewed(bucketed_comments, burst_buckets, ["video_id", "cell"])
        .groupBy("video_id", *burst_metrics)
        .agg(F.count_distinct("author").alias("author_count"))
    )


def compute_daily_trend(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count comments per channel and UTC day, with a rolling seven-day total and a running total.

    Window partitions stay small because they hold at most one row per day.
    """
    per_video = (
        parse_comment_timestamps(comments)
        .groupBy("video_id", day_of(F.col("written")).alias("comment_day"))
        .count()
    )
    daily = (
        with_playlist(per_video, videos)
        .groupBy("playlist_id", "comment_day")
        .agg(F.sum("count").alias("comment_count"))
    )
    date_window = Window.partitionBy("playlist_id").orderBy(F.unix_date("comment_day"))
    trend = daily.withColumns(
        {
            "last_7_days": F.sum("comment_count").over(date_window.rangeBetween(-6, 0)),
            "running_total": F.sum("comment_count").over(date_window),
        }
    )
    return with_channel(trend, channels).select(
        "channel_id", *trend.drop("playlist_id").columns
    )


def find_duplicate_comment_candidates(comments: DataFrame, copies: int) -> DataFrame:
    """Return long comments whose ``plain_text`` may occur at least ``copies`` times, with no false negatives.

    Nearly all texts are unique. Counting 64-bit hashes filters those out without shuffling any text.
    Callers then group by the text itself, so hash collisions cannot affect the result.
    """
    normalized = comments.withColumn(
        "plain_text", with_pushdown_barrier(plain_text(F.col("comment_text")))
    )
    hashed = normalized.filter(
        F.length("plain_text") >= LONG_COMMENT_CHARACTERS
    ).withColumn("hash", F.xxhash64("plain_text"))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") >= copies).select("hash")
    )
    return join_skewed(hashed, duplicate_hashes, "hash", "left_semi").drop("hash")


def find_copy_pasted_comments(comments: DataFrame, min_videos: int = 3) -> DataFrame:
    """Find long comment texts posted on at least ``min_videos`` videos, after normalizing case and whitespace."""
    text_stats = (
        find_duplicate_comment_candidates(comments, min_videos)
        .groupBy("plain_text")
        .agg(
            F.count("*").alias("comment_count"),
            F.count_distinct("video_id").alias("video_count"),
            F.count_distinct(author()).alias("author_count"),
            F.min(parse_publish_time("comment_published_date")).alias("first_seen"),
        )
    )
    return text_stats.filter(F.col("video_count") >= min_videos)
