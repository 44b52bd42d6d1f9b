"""Video performance metrics: engagement by duration and comment latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null, safe_divide, decimal_sum
from channelmill.functions.times import DAY, SECOND, to_micros
from channelmill.operators.joins import join_skewed
from channelmill.operators.ordered import exact_median
from channelmill.sources.scratch import materialize
from channelmill.warehouse.relations import (
    parse_comment_timestamps,
    dated_videos,
    with_stored_comment_count,
)

SHORT_VIDEO_THRESHOLD_SECONDS = 4 * 60
LONG_VIDEO_THRESHOLD_SECONDS = 20 * 60


def compute_engagement_by_length(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute median views, like rate and mean stored comment count by duration band and caption status."""
    duration = F.col("duration_seconds")
    band = (
        F.when(duration.isNull(), "unknown")
        .when(duration < SHORT_VIDEO_THRESHOLD_SECONDS, "short")
        .when(duration > LONG_VIDEO_THRESHOLD_SECONDS, "long")
        .otherwise("medium")
    )
    has_both_counts = F.col("view_count").isNotNull() & F.col("like_count").isNotNull()
    banded_videos = videos.withColumns(
        {
            "kind": F.struct(band.alias("band"), "caption_status"),
            "rated_likes": F.when(has_both_counts, F.col("like_count")),
            "rated_views": F.when(has_both_counts, F.col("view_count")),
        }
    )
    engagement = (
        with_stored_comment_count(banded_videos, comments)
        .groupBy("kind")
        .agg(
            F.count("*").alias("video_count"),
            safe_divide(decimal_sum("rated_likes"), decimal_sum("rated_views")).alias(
                "like_rate"
            ),
            F.avg("comments_held").alias("mean_comments"),
        )
    )
    return engagement.join(
        exact_median(banded_videos, ["kind"], "view_count"), "kind", "left"
    ).select(
        "kind.*",
        "video_count",
        F.col("median").alias("median_views"),
        "like_rate",
        "mean_comments",
    )


def compute_comment_latency(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Summarize the delay from publication to comment for each video with a valid publish time.

    Comments that predate their video, such as on a premiere, are counted separately and excluded
    from the latency metrics.
    """
    video_times = dated_videos(videos).select("video_id", "published")
    comment_times = parse_comment_timestamps(comments).select("video_id", "written")
    delay = F.col("delay")
    delays = materialize(
        join_skewed(comment_times, video_times, "video_id").select(
            "video_id",
            (to_micros(F.col("written")) - to_micros(F.col("published"))).alias(
                "delay"
            ),
        )
    )
    count_exprs = {
        "early_comments": F.count_if(delay < 0),
        "timed_comments": F.count_if(delay >= 0),
        "first_day_comments": F.count_if((delay >= 0) & (delay < DAY)),
    }
    per_video = delays.groupBy("video_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(F.when(delay >= 0, delay)).alias("first"),
    )
    medians = exact_median(delays.filter(delay >= 0), ["video_id"], "delay")
    return (
        video_times.join(per_video, "video_id", "left")
        .join(medians, "video_id", "left")
        .select(
            "video_id",
            *(zero_if_null(name).alias(name) for name in count_exprs),
            (F.col("first") / SECOND).alias("first_delay_seconds"),
            (F.col("median") / SECOND).alias("median_delay_seconds"),
        )
    )
