"""Denormalize the warehouse tables into nested documents of bounded size, one or more per video."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.expressions import collect_in_order
from channelmill.functions.numbers import zero_if_null
from channelmill.operators.joins import join_skewed
from channelmill.operators.ordered import SlicedGroups
from channelmill.sources.scratch import materialize
from channelmill.warehouse.relations import comments_held

COMMENTS_PER_PAGE = 5_000

_COMMENT_COLUMNS = (
    "comment_id",
    "comment_text",
    "comment_author",
    "comment_published_date",
)


def _page_number(position: Column, page_size: int) -> Column:
    return F.floor(position / page_size).cast("int")


def _paginate_comments(
    comments: DataFrame, multi_page_videos: DataFrame, page_size: int
) -> DataFrame:
    """Split each video's comments into pages, newest first. Only ``multi_page_videos`` have more than one page."""
    newest_first = [F.desc_nulls_last("comment_published_date"), "comment_id"]
    sliced = SlicedGroups.by_range(
        join_skewed(comments, multi_page_videos, "video_id", "left_semi"),
        ["video_id"],
        newest_first,
    )
    single_page_comments = join_skewed(
        comments, multi_page_videos, "video_id", "left_anti"
    ).withColumn("position", F.lit(0))
    return (
        sliced.look_back(totals={"position": F.lit(1)})
        .unionByName(single_page_comments)
        .withColumn("page_no", _page_number(F.col("position"), page_size))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("video_id", "page_no").orderBy(*newest_first)
            ),
        )
        .groupBy("video_id", "page_no")
        .agg(collect_in_order("place", F.struct(*_COMMENT_COLUMNS)).alias("comments"))
    )


def video_documents(
    channels: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
    page_size: int = COMMENTS_PER_PAGE,
) -> DataFrame:
    """Build one document per video and comment page, including the video's channels. Arrays are never null.

    Pages are joined on both video id and page number, so a hot video's pages stay spread across partitions.
    """
    comments = comments.filter(F.col("video_id").isNotNull())
    last_page = _page_number(F.col("comments_held") - 1, page_size).alias("last_page")
    multi_page_videos = materialize(
        comments_held(comments).select("video_id", last_page).filter("last_page > 0")
    )
    channels_by_playlist = channels.groupBy("playlist_id").agg(
        F.sort_array(F.collect_list(F.struct("channel_id", "channel_name"))).alias(
            "channels"
        )
    )
    headers = (
        join_skewed(
            videos.select("video_id", "video_name", "playlist_id"),
            channels_by_playlist,
            "playlist_id",
            "left",
        )
        .join(multi_page_videos, "video_id", "left")
        .withColumn(
            "page_no", F.explode(F.sequence(F.lit(0), zero_if_null("last_page")))
        )
    )
    return headers.join(
        _paginate_comments(comments, multi_page_videos, page_size),
        ["video_id", "page_no"],
        "left",
    ).select(
        "video_id",
        "page_no",
        "video_name",
        F.coalesce("channels", F.array()).alias("channels"),
        F.coalesce("comments", F.array()).alias("comments"),
    )
