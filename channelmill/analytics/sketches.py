"""Bounded-size sketches that approximate metrics whose exact computation needs a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.functions.text import has_author
from channelmill.functions.times import day_of
from channelmill.operators.joins import join_skewed
from channelmill.warehouse.relations import (
    parse_comment_timestamps,
    dated_videos,
    with_playlist,
)

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KiB, and less for small sets.
HLL_BITS = 14
# The KLL sketch is exact up to this many values; beyond that, its rank error is within about 0.0002.
KLL_SIZE = 16_384

PERCENTILES = (25, 50, 75, 90, 99)
VIDEO_METRICS = ("view_count", "like_count", "duration_seconds")


def _audience_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("comment_count"),
        F.hll_sketch_agg("comment_author", HLL_BITS).alias("authors"),
    ]


def estimate_channel_audience(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Estimate distinct authors per channel, with an exact count of the comments that have an author."""
    per_video = (
        comments.filter(has_author()).groupBy("video_id").agg(*_audience_agg_exprs())
    )
    per_playlist = (
        with_playlist(per_video, videos)
        .groupBy("playlist_id")
        .agg(
            F.sum("comment_count").alias("comment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
        )
    )
    return join_skewed(channels, per_playlist, "playlist_id", "left").select(
        "channel_id",
        *(
            zero_if_null(name).alias(name)
            for name in ("comment_count", "approx_authors")
        ),
    )


def build_daily_sketches(comments: DataFrame) -> DataFrame:
    """Aggregate comments that have an author into a count and a mergeable ``authors`` HLL sketch per UTC day."""
    day = day_of(F.col("written")).alias("comment_day")
    return (
        parse_comment_timestamps(comments.filter(has_author()))
        .groupBy(day)
        .agg(*_audience_agg_exprs())
    )


def estimate_rolling_audience(daily_sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct authors for each day and for the rolling window of ``days`` days ending on it.

    Expects the output of ``build_daily_sketches``.
    """
    exploded = daily_sketches.withColumn(
        "days_on", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    is_same_day = F.col("days_on") == 0
    return (
        exploded.groupBy(F.date_add("comment_day", "days_on").alias("comment_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("comment_count"))).alias("comment_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("authors"))).alias(
                "approx_day_authors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias(
                f"approx_{days}_day_authors"
            ),
        )
        .dropna(subset=["comment_count"])
    )


def estimate_video_percentiles(
    videos: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of views, likes and duration for each publish year.

    The KLL sketch stores 64-bit integers. ``percentile_approx`` casts to double, which loses
    precision on very large counts and can return a value that is not in the data.
    """
    sketches = (
        dated_videos(videos)
        .withColumn("publish_year", F.year("published"))
        .unpivot("publish_year", list(VIDEO_METRICS), "metric", "value")
        .dropna(subset=["value"])
        .groupBy("publish_year", "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.kll_sketch_agg_bigint("value", KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    ).alias("pct", "approx_value")
    return sketches.select("*", by_percentile).select(
        "publish_year", "metric", "pct", "value_count", "approx_value"
    )


def find_frequent_commenters(
    comments: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return comment counts for authors with at least ``min_share`` of all comments that have an author.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates with no false negatives. A
    second scan counts only those candidates, which avoids shuffling the full set of authors.
    """
    authored_comments = comments.filter(has_author()).select("comment_author")
    candidates = authored_comments.freqItems(
        ["comment_author"], support=min_share / 2
    ).select(F.explode("comment_author_freqItems").alias("comment_author"))
    return (
        authored_comments.join(F.broadcast(candidates), "comment_author", "left_semi")
        .groupBy("comment_author")
        .agg(F.count("*").alias("approx_comments"))
        .withColumn("total_comments", authored_comments.agg(F.count("*")).scalar())
        .filter(F.col("approx_comments") / F.col("total_comments") >= min_share)
    )
