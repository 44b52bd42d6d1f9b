"""Forecast a video's view count at its next harvest from view growth across earlier harvests.

Videos of the same age show similar relative growth regardless of popularity: an initial spike, then a
long tail. The model is a single piecewise linear growth curve of log views against log age. Each
segment uses the median slope of the videos observed in it, which makes the fit robust to recounts
and one-off spikes.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.times import days_between, timestamp_lit, parse_publish_time
from channelmill.lake.history import get_view_counts
from channelmill.sources.scratch import materialize

# Assumed age at the first snapshot for videos with a missing or unparseable publish time.
DEFAULT_AGE_DAYS = 365
# Width of each curve segment, in ln(1 + days).
SEGMENT_WIDTH = 0.25
# Smoothing weight of an observation one segment away, so that sparse segments borrow from their neighbours.
NEIGHBOUR_WEIGHT = 0.05


def _log_age(snapshot_column: str) -> Column:
    harvested_at = F.col(f"{snapshot_column}.harvested_at")
    fallback_age = DEFAULT_AGE_DAYS + days_between(
        F.col("first.harvested_at"), harvested_at
    )
    return F.log1p(
        F.greatest(
            F.coalesce(days_between(F.col("published"), harvested_at), fallback_age),
            F.lit(0.0),
        )
    )


def _build_view_histories(lake: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each video's ``first`` and ``last`` snapshots before the cutoff and the ``next`` one, with log ages."""
    before_cutoff = F.col("harvested_at") < timestamp_lit(cutoff)
    snapshot = F.struct("harvest_id", "video_pos", "harvested_at", "view_count")
    return (
        get_view_counts(lake, "published_at")
        .groupBy("video_id")
        .agg(
            F.min(F.when(before_cutoff, snapshot)).alias("first"),
            F.max(F.when(before_cutoff, snapshot)).alias("last"),
            F.min(F.when(~before_cutoff, snapshot)).alias("next"),
            F.min(F.when(before_cutoff, parse_publish_time("published_at"))).alias(
                "published"
            ),
        )
        .dropna(subset=["last"])
        .withColumns(
            {f"{name}_age": _log_age(name) for name in ("first", "last", "next")}
        )
    )


def _fit_slopes(videos: DataFrame) -> list[float]:
    """Estimate the slope of each curve segment from videos observed at two different ages."""
    slope = (F.log1p("last.view_count") - F.log1p("first.view_count")) / (
        F.col("last_age") - F.col("first_age")
    )
    segment = F.floor((F.col("first_age") + F.col("last_age")) / 2 / SEGMENT_WIDTH)
    segment_stats = (
        videos.filter("last_age > first_age")
        .groupBy(segment)
        .agg(F.greatest(F.percentile_approx(slope, 0.5), F.lit(0.0)), F.count("*"))
        .collect()
    )
    segments = np.arange(
        (videos.agg(F.max("next_age")).first()[0] or 0) // SEGMENT_WIDTH + 1
    )
    if not segment_stats:
        return [0.0] * len(segments)
    observed_segments, slopes, counts = np.array(sorted(segment_stats)).T
    weights = counts * NEIGHBOUR_WEIGHT ** np.abs(segments[:, None] - observed_segments)
    return (weights @ slopes / weights.sum(axis=1)).tolist()


def _segment_growth(slope: Column, piece: Column) -> Column:
    start = piece * SEGMENT_WIDTH
    overlap = F.least("next_age", start + SEGMENT_WIDTH) - F.greatest("last_age", start)
    return slope * F.greatest(overlap, F.lit(0.0))


def forecast_views(lake: DataFrame, cutoff: datetime) -> DataFrame:
    """Return predicted and actual views at the next harvest for videos observed on both sides of the cutoff."""
    videos = materialize(_build_view_histories(lake, cutoff))
    growth = F.aggregate(
        F.transform(F.lit(_fit_slopes(videos)), _segment_growth),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return videos.dropna(subset=["next"]).select(
        "video_id",
        F.col("next.harvested_at").alias("target_at"),
        F.col("last.view_count").alias("last_views"),
        F.col("next.view_count").alias("actual_views"),
        F.least(F.expm1(F.log1p("last.view_count") + growth), F.lit(1e18)).alias(
            "predicted_views"
        ),
    )
