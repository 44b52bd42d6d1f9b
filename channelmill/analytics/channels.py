"""Channel publishing metrics. A shared playlist's metrics are fully attributed to each of its channels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null, safe_divide, decimal_sum
from channelmill.functions.text import author
from channelmill.functions.times import (
    HOUR,
    to_micros,
    month_number,
    month_of,
    parse_publish_time,
    published_in,
)
from channelmill.operators.joins import join_skewed
from channelmill.operators.ordered import SlicedGroups, exact_median
from channelmill.operators.ranking import top_per_group
from channelmill.warehouse.relations import dated_videos, with_channel, with_playlist


def summarize_channels(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return one summary row per channel with video, view, like, comment and distinct author counts."""
    views_desc_key = F.struct(
        F.col("view_count").isNull(), F.bitwise_not("view_count"), "video_id"
    )
    video_stats = videos.groupBy("playlist_id").agg(
        F.count("*").alias("video_count"),
        F.sum("view_count").alias("video_views"),
        F.sum("like_count").alias("video_likes"),
        F.min(views_desc_key)["video_id"].alias("top_video_id"),
    )
    comment_stats = (
        with_playlist(
            comments.groupBy("video_id", author().alias("author")).count(), videos
        )
        .groupBy("playlist_id")
        .agg(
            F.sum("count").alias("comment_count"),
            F.count_distinct("author").alias("author_count"),
        )
    )
    per_playlist = video_stats.join(comment_stats, "playlist_id", "left")
    count_cols = (
        "video_count",
        "video_views",
        "video_likes",
        "comment_count",
        "author_count",
    )
    return join_skewed(channels, per_playlist, "playlist_id", "left").select(
        "channel_id",
        "channel_name",
        "subscribers",
        *(zero_if_null(name).alias(name) for name in count_cols),
        safe_divide(zero_if_null("video_likes"), F.col("video_views")).alias(
            "like_rate"
        ),
        "top_video_id",
    )


def get_top_videos(
    channels: DataFrame, videos: DataFrame, count: int = 10
) -> DataFrame:
    """Return each channel's most viewed videos with their share of its total video views."""
    valid_videos = videos.select(
        "playlist_id", "video_id", "video_name", "view_count"
    ).filter("playlist_id IS NOT NULL AND view_count IS NOT NULL")
    totals = valid_videos.groupBy("playlist_id").agg(
        decimal_sum("view_count").alias("all_views")
    )
    top_videos = top_per_group(
        valid_videos, ["playlist_id"], [F.desc("view_count"), "video_id"], count
    )
    return with_channel(top_videos.join(totals, "playlist_id"), channels).select(
        "channel_id",
        "place",
        "video_id",
        "video_name",
        "view_count",
        safe_divide(F.col("view_count"), F.col("all_views")).alias("view_share"),
    )


def get_channels_active_in_year(
    channels: DataFrame, videos: DataFrame, year: int
) -> DataFrame:
    """Return the channels that published in ``year`` (UTC), with upload count and first and last publish times."""
    publish_time = parse_publish_time("published_at")
    upload_stats = (
        videos.filter(published_in("published_at", year))
        .groupBy("playlist_id")
        .agg(
            F.count("*").alias("video_count"),
            F.min(publish_time).alias("first_published"),
            F.max(publish_time).alias("last_published"),
        )
    )
    active_channels = with_channel(upload_stats, channels, "channel_name")
    return active_channels.select(
        "channel_id", "channel_name", "video_count", "first_published", "last_published"
    )


def compute_publishing_rollup(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Roll up uploads, views, likes and duration by channel, year and month, with subtotals and a grand total.

    ``rollup`` duplicates its input once per grouping level, so videos are pre-aggregated by month.
    """
    metric_cols = ("view_count", "like_count", "duration_seconds")
    rollup_cols = ("channel_id", "publish_year", "publish_month")
    monthly = (
        dated_videos(videos)
        .groupBy("playlist_id", month_of(F.col("published")).alias("month"))
        .agg(
            F.count("*").alias("video_count"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .withColumns(
            {"publish_year": F.year("month"), "publish_month": F.month("month")}
        )
    )
    totals = (
        with_channel(monthly, channels)
        .rollup(*rollup_cols)
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("video_count", *metric_cols)
            )
        )
    )
    grain = (
        F.when(F.col("channel_id").isNull(), "total")
        .when(F.col("publish_year").isNull(), "channel")
        .when(F.col("publish_month").isNull(), "year")
        .otherwise("month")
    )
    return totals.select(grain.alias("grain"), "*")


def _compute_longest_streaks(uploads: DataFrame) -> DataFrame:
    """Return each playlist's longest streak of consecutive months with an upload.

    Window partitions stay small because they hold at most one row per month.
    """
    months = uploads.select(
        "playlist_id", month_of(F.col("published")).alias("month")
    ).distinct()
    streak_id = month_number(F.col("month")) - F.row_number().over(
        Window.partitionBy("playlist_id").orderBy("month")
    )
    streaks = (
        months.withColumn("run", streak_id)
        .groupBy("playlist_id", "run")
        .agg(F.count("*").cast("int").alias("months"), F.min("month").alias("start"))
    )
    return streaks.groupBy("playlist_id").agg(
        F.max("months").alias("longest_streak_months"),
        F.min_by("start", F.struct(-F.col("months"), "start")).alias("streak_start"),
    )


def compute_upload_cadence(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute upload gaps and the longest monthly streak for channels with at least two timestamped uploads."""
    uploads = dated_videos(videos.filter("playlist_id IS NOT NULL")).select(
        "playlist_id", "video_id", "published"
    )
    ordered_uploads = SlicedGroups.by_range(
        uploads, ["playlist_id"], ["published", "video_id"]
    )
    gaps = (
        ordered_uploads.look_back(latest={"previous": F.col("published")})
        .select(
            "playlist_id",
            (to_micros(F.col("published")) - to_micros(F.col("previous"))).alias("gap"),
        )
        .dropna()
    )
    cadence = (
        gaps.groupBy("playlist_id")
        .agg((F.count("*") + 1).alias("video_count"), F.max("gap").alias("max_gap"))
        .join(exact_median(gaps, ["playlist_id"], "gap"), "playlist_id")
        .join(_compute_longest_streaks(ordered_uploads.rows), "playlist_id")
    )
    return with_channel(cadence, channels).select(
        "channel_id",
        "video_count",
        (F.col("median") / HOUR).alias("median_gap_hours"),
        (F.col("max_gap") / HOUR).alias("max_gap_hours"),
        "longest_streak_months",
        "streak_start",
    )
