"""Nest the records of each accepted harvest into a single lake document."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.functions.expressions import collect_in_order
from channelmill.harvest.linking import get_accepted_videos
from channelmill.operators.joins import join_skewed

PAGES_PER_CHUNK = 256

_VIDEO_KEY_COLUMNS = ("harvest_id", "video_id")


def _alias_as_fields(field_mapping: Mapping[str, str]) -> list[Column]:
    return [F.col(column).alias(field) for column, field in field_mapping.items()]


def _build_comment_struct(entry: Column) -> Column:
    return F.struct(
        *(
            (F.col(column) if column == "video_id" else entry[column]).alias(field)
            for column, field in schemas.COMMENT_FIELDS.items()
        )
    )


def _collect_comment_chunks(
    accepted_df: DataFrame, comment_pages_df: DataFrame
) -> DataFrame:
    """Collect each harvest's comments into ``runs``: chunks of one video's consecutive pages, in page order.

    Pages are first filtered to accepted videos, then the chunks are built and sorted in parallel,
    so the final per-harvest aggregation only has to order a few chunks.
    """
    accepted_pages_df = join_skewed(
        comment_pages_df,
        get_accepted_videos(accepted_df).select(*_VIDEO_KEY_COLUMNS),
        _VIDEO_KEY_COLUMNS,
        "left_semi",
    )
    comments = F.flatten(
        collect_in_order("page_no", F.transform("entries", _build_comment_struct))
    ).alias("comments")
    chunks_df = accepted_pages_df.groupBy(
        *_VIDEO_KEY_COLUMNS, F.floor(F.col("page_no") / PAGES_PER_CHUNK).alias("run_no")
    ).agg(comments)
    return chunks_df.groupBy("harvest_id").agg(
        collect_in_order("run_no", F.struct("video_id", "comments")).alias("runs")
    )


def _with_comments(video: Column) -> Column:
    video_chunks = F.filter(
        "runs", lambda chunk: chunk["video_id"] == video["Video_Id"]
    )
    return video.withField(
        "comments", F.coalesce(F.flatten(video_chunks["comments"]), F.array())
    )


def nest_documents(accepted_df: DataFrame, comment_pages_df: DataFrame) -> DataFrame:
    """Build one document per harvest from ``get_accepted_harvests``. Parents without children get an empty array.

    The lake format stores each harvest as a single row, which must fit in executor memory.
    Use ``channelmill.harvest.snapshots`` to load harvests of any size into the warehouse without nesting.
    """
    harvests_df = accepted_df.groupBy("harvest_id").agg(
        F.first(F.struct(*_alias_as_fields(schemas.CHANNEL_FIELDS))).alias("channel"),
        collect_in_order(
            "video_pos", F.struct(*_alias_as_fields(schemas.VIDEO_FIELDS))
        ).alias("videos"),
        F.first("harvested_at").alias("harvested_at"),
    )
    # Use a sort-merge join: both sides are co-partitioned, and underestimated array sizes make broadcasting unsafe.
    documents_df = harvests_df.join(
        _collect_comment_chunks(accepted_df, comment_pages_df).hint("merge"),
        "harvest_id",
        "left",
    )
    return documents_df.withColumn(
        "videos", F.transform("videos", _with_comments)
    ).drop("runs")
