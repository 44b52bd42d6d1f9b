"""Warehouse data quality checks: referential integrity, rows lost to quarantine, and coverage per channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.functions.numbers import zero_if_null, safe_divide
from channelmill.lake.snapshots import LAKE_ORDER, Snapshots
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import union_all
from channelmill.sources.dataset import StoredTables
from channelmill.warehouse.loading import set_aside, usable_rows
from channelmill.warehouse.relations import with_stored_comment_count


def _select_findings(
    df: DataFrame, problem: Column | str, key: str, foreign_key: str
) -> DataFrame:
    return df.select(
        F.lit(problem).alias("problem"),
        F.col(key).alias("row_key"),
        F.col(foreign_key).alias("ref_key"),
    )


def _find_orphans(
    problem: str, df: DataFrame, key: str, foreign_key: str, parents: DataFrame
) -> DataFrame:
    return _select_findings(
        join_skewed(
            df.select(key, foreign_key),
            parents.select(foreign_key),
            foreign_key,
            "left_anti",
        ),
        problem,
        key,
        foreign_key,
    )


def find_integrity_violations(tables: StoredTables) -> DataFrame:
    """Find missing or shared parents that make reports drop or duplicate rows. Return one row per violation."""
    channels, playlists, videos, comments = tables
    owner_counts = channels.groupBy("playlist_id").count()
    channels_sharing_playlist = join_skewed(
        channels, owner_counts.filter(F.col("count") > 1), "playlist_id", "left_semi"
    )

    owners = channels.select("channel_id", F.struct("playlist_id").alias("owner"))
    mismatched_playlists = join_skewed(playlists, owners, "channel_id", "left").filter(
        ~F.col("playlist_id").eqNullSafe(F.col("owner.playlist_id"))
    )
    owner_problem = F.when(
        F.col("owner").isNull(), "playlist_without_channel"
    ).otherwise("playlist_owner_differs")

    return union_all(
        [
            _find_orphans(
                "channel_without_playlist",
                channels,
                "channel_id",
                "playlist_id",
                playlists,
            ),
            _select_findings(
                channels_sharing_playlist,
                "channel_shares_playlist",
                "channel_id",
                "playlist_id",
            ),
            _select_findings(
                mismatched_playlists, owner_problem, "playlist_id", "channel_id"
            ),
            _find_orphans(
                "video_without_channel", videos, "video_id", "playlist_id", owner_counts
            ),
            _find_orphans(
                "comment_without_video", comments, "comment_id", "video_id", videos
            ),
        ]
    )


def find_quarantine_losses(snapshots: Snapshots, tables: StoredTables) -> DataFrame:
    """Return each snapshot that a load quarantines, flagging those that leave a row missing from the warehouse.

    A snapshot is ``lost`` unless its id is already stored or also appears in a valid snapshot.
    """
    join_keys = ["table_name", "row_key"]
    retained_keys = union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("row_key"),
            F.lit(False).alias("lost"),
        )
        for spec in schemas.SNAPSHOT_TABLES
        for df in (
            getattr(tables, spec.name),
            usable_rows(getattr(snapshots, spec.name), spec),
        )
        # For tables without counters, only snapshots with no id are quarantined.
        if spec.counters
    )
    return join_skewed(
        set_aside(snapshots), retained_keys.distinct(), join_keys, "left"
    ).select(*join_keys, *LAKE_ORDER, "reason", F.col("lost").isNull().alias("lost"))


def compute_coverage(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compare each channel's stored video and comment counts with the totals reported by the platform."""
    metrics = {
        "videos_held": F.count("*"),
        "reported_comments": F.sum("comment_count"),
        "comments_held": F.sum("comments_held"),
        "videos_short": F.count_if(F.col("comments_held") < F.col("comment_count")),
    }
    playlist_metrics = (
        with_stored_comment_count(videos, comments)
        .groupBy("playlist_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    totals = join_skewed(channels, playlist_metrics, "playlist_id", "left").select(
        "channel_id",
        F.col("total_videos").alias("reported_videos"),
        *(zero_if_null(name).alias(name) for name in metrics),
    )
    return totals.withColumns(
        {
            "video_coverage": safe_divide(
                F.col("videos_held"), F.col("reported_videos")
            ),
            "comment_coverage": safe_divide(
                F.col("comments_held"), F.col("reported_comments")
            ),
        }
    )
