"""Upserts and deletes of stored rows, which the insert-only load does not handle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.functions.numbers import zero_if_null
from channelmill.harvest.paging import listed_comments, listing_outcomes
from channelmill.harvest.records import video_answers
from channelmill.lake.snapshots import get_lake_order_columns
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import (
    compare_by_key,
    first_per_key,
    last_per_key,
    merge,
)
from channelmill.schemas import TableSpec
from channelmill.warehouse.loading import usable_rows
from channelmill.warehouse.relations import comments_held


def merge_latest(snapshots: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert the latest valid snapshot per key and return the table with each row's ``action``."""
    latest = last_per_key(
        usable_rows(snapshots, spec), [spec.key], get_lake_order_columns(snapshots)
    )
    return merge(stored, latest, spec.key)


def compute_comment_changes(
    listings: DataFrame, pages: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute the inserts, updates and deletes that sync stored comments with the latest complete listings.

    Incomplete listings are ignored, since only a fully paginated listing proves that a comment was
    deleted. Deletes carry the stored values; inserts and updates carry the values from the listing.
    """
    complete_listings = listing_outcomes(listings, pages).filter(
        F.col("reason").isNull()
    )
    latest_harvests = complete_listings.groupBy("video_id").agg(
        F.max("harvest_id").alias("harvest_id")
    )
    harvested_comments = listed_comments(
        join_skewed(pages, latest_harvests, ["harvest_id", "video_id"], "left_semi")
    )
    deduplicated = first_per_key(
        harvested_comments.withColumn("newest_first", F.bitwise_not("harvest_id")),
        ["comment_id"],
        ["newest_first", "video_id", "comment_pos"],
    )
    diff = compare_by_key(comments, deduplicated, "comment_id")
    candidate_changes = diff.filter(
        "action != 'unchanged' OR incoming IS NULL"
    ).withColumns(
        {
            "values": F.coalesce("incoming", "stored"),
            "listed": F.col("incoming").isNotNull(),
        }
    )
    changes = join_skewed(
        candidate_changes.select("comment_id", "action", "listed", "values.*"),
        latest_harvests,
        "video_id",
        "left",
    ).filter("listed OR harvest_id IS NOT NULL")
    action = F.when(F.col("listed"), F.col("action")).otherwise("deleted")
    return changes.select(
        "comment_id", action.alias("action"), *schemas.COMMENTS.columns[1:]
    )


def apply_changes(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the stored table with the inserts, updates and deletes applied."""
    upserts = changes.filter(F.col("action") != "deleted").select(*stored.columns)
    return stored.join(changes.select(key), key, "left_anti").unionByName(upserts)


def find_unavailable_videos(video_responses: DataFrame) -> DataFrame:
    """Return the ids of videos whose latest response marks them as unavailable on the platform."""
    by_video = video_answers(video_responses).groupBy("video_id")
    return (
        by_video.agg(F.max_by("available", "harvest_id").alias("served"))
        .filter("NOT served")
        .drop("served")
    )


def count_rows_to_purge(
    video_ids: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count the video and comment rows a purge would delete per video id, omitting ids with no stored rows."""
    comment_counts = comments_held(
        join_skewed(comments.select("video_id"), video_ids, "video_id", "left_semi")
    )
    matched = videos.join(video_ids, "video_id", "left_semi").select(
        "video_id", "video_name", F.lit(1).alias("one")
    )
    return matched.join(comment_counts, "video_id", "full").select(
        "video_id",
        "video_name",
        zero_if_null("one").cast("bigint").alias("videos_deleted"),
        zero_if_null("comments_held").alias("comments_deleted"),
    )


def exclude_videos(df: DataFrame, video_ids: DataFrame) -> DataFrame:
    """Return the videos or comments whose ``video_id`` is null or not in ``video_ids``."""
    return join_skewed(
        df, video_ids.select("video_id"), "video_id", "left_anti"
    ).select(*df.columns)
