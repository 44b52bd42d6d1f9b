"""Flatten lake documents into snapshots. A snapshot is one channel, video or comment in one document.

Snapshots use the warehouse's column names, but counters remain strings. Lake order is by
``harvest_id``, then ``video_pos``, then ``comment_pos``. Duplicate documents produce duplicate
snapshots; most jobs already deduplicate by ID, so leaving them in avoids an extra shuffle.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.numbers import counter, zero_if_null
from channelmill.schemas import CHANNEL_FIELDS, COMMENT_FIELDS, VIDEO_FIELDS

LAKE_ORDER = ("harvest_id", "video_pos", "comment_pos")

_VIDEO_STRUCT_FIELDS = {**VIDEO_FIELDS, "comments": "comments"}


class Snapshots(NamedTuple):
    """The channel, video and comment snapshots to load into the warehouse."""

    channels: DataFrame
    videos: DataFrame
    comments: DataFrame


def get_lake_order_columns(snapshots: DataFrame) -> list[str]:
    """Return the ``LAKE_ORDER`` sort columns present in ``snapshots``."""
    return [column for column in LAKE_ORDER if column in snapshots.columns]


def channel_field(column: str) -> Column:
    """Return a field of the ``channel`` struct, aliased to its flattened column name."""
    return F.col(f"channel.{CHANNEL_FIELDS[column]}").alias(column)


def project_video_fields(columns: Iterable[str]) -> Column:
    """Project the ``videos`` array to the given fields, aliased to their flattened column names.

    Exploding ``videos`` directly makes Spark read every field, including comments. Zipping the required
    fields first enables nested column pruning.
    """
    return F.arrays_zip(
        *(
            F.col(f"videos.{_VIDEO_STRUCT_FIELDS[column]}").alias(column)
            for column in columns
        )
    )


def extract_channel_snapshots(lake: DataFrame) -> DataFrame:
    """Return one channel snapshot per document."""
    return lake.select(
        "harvest_id", "harvested_at", *map(channel_field, CHANNEL_FIELDS)
    )


def extract_video_snapshots(
    lake: DataFrame, columns: Iterable[str] = tuple(VIDEO_FIELDS)
) -> DataFrame:
    """Explode each document into one row per video, with ``columns`` and the document's channel and playlist IDs."""
    document_columns = [
        "harvest_id",
        "harvested_at",
        channel_field("channel_id"),
        channel_field("playlist_id"),
    ]
    exploded = lake.select(
        *document_columns,
        F.posexplode(project_video_fields(columns)).alias("video_pos", "video"),
    )
    return exploded.select("*", "video.*").drop("video")


def extract_comment_snapshots(lake: DataFrame) -> DataFrame:
    """Explode each document into one row per comment. ``video_id`` comes from the comment, not its parent video."""
    return (
        lake.select(
            "harvest_id", F.posexplode("videos.comments").alias("video_pos", "comments")
        )
        .select(
            "harvest_id",
            "video_pos",
            F.posexplode("comments").alias("comment_pos", "comment"),
        )
        .select(
            *LAKE_ORDER,
            *(
                F.col(f"comment.{field}").alias(name)
                for name, field in COMMENT_FIELDS.items()
            ),
        )
    )


def unnest(lake: DataFrame) -> Snapshots:
    """Flatten the lake into channel, video and comment snapshots."""
    return Snapshots(
        extract_channel_snapshots(lake),
        extract_video_snapshots(lake),
        extract_comment_snapshots(lake),
    )


def video_history(lake: DataFrame) -> DataFrame:
    """Return deduplicated video snapshots for every harvest, with counters parsed as numbers (null if invalid)."""
    counters = ("view_count", "like_count", "comment_count")
    typed = extract_video_snapshots(
        lake, ["video_id", "video_name", *counters, "comments"]
    ).select(
        "harvest_id",
        "video_pos",
        "harvested_at",
        "channel_id",
        "playlist_id",
        "video_id",
        "video_name",
        *(counter(F.col(name)).alias(name) for name in counters),
        zero_if_null(F.array_size("comments")).cast("bigint").alias("comments_held"),
    )
    return typed.dropDuplicates(["harvest_id", "video_pos"])


def document_size_exprs() -> dict[str, Column]:
    """Return expressions that count the videos and comments in a document."""
    comment_count = F.aggregate(
        "videos.comments",
        F.lit(0).cast("bigint"),
        lambda acc, comments: acc + zero_if_null(F.array_size(comments)),
    )
    return {
        "video_count": zero_if_null(F.array_size("videos")).cast("bigint"),
        "comment_count": zero_if_null(comment_count),
    }
