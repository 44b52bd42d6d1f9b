"""Extract flat channel, playlist, video and comment records from parsed API items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.functions.durations import (
    format_duration,
    duration_seconds,
    is_duration,
)
from channelmill.functions.expressions import all_not_null
from channelmill.functions.numbers import counter_text_or_zero
from channelmill.harvest.answers import (
    REQUEST_KEY_COLUMNS,
    answers,
    first_item,
    filter_first_pages,
)

# Maximum number of videos per harvest, all taken from the first page of the uploads playlist.
VIDEOS_PER_HARVEST = 50


def channel_answers(responses_df: DataFrame) -> DataFrame:
    """Return the channel fields of each successful channel call; ``complete`` is true if none is null."""
    item = first_item()
    fields = {
        "channel_name": item["snippet"]["title"],
        "subscribers": item["statistics"]["subscriberCount"],
        "views": item["statistics"]["viewCount"],
        "description": item["snippet"]["description"],
        "total_videos": item["statistics"]["videoCount"],
        "playlist_id": item["contentDetails"]["relatedPlaylists"]["uploads"],
    }
    successful_df = answers(
        filter_first_pages(responses_df),
        schemas.CHANNEL_BODY,
        REQUEST_KEY_COLUMNS,
        **fields,
        complete=all_not_null(fields.values()),
    )
    return successful_df.withColumnRenamed("request_key", "channel_id")


def channel_records(responses_df: DataFrame) -> DataFrame:
    """Return one record per complete channel response. The ID comes from the request; counters remain strings."""
    return (
        channel_answers(responses_df)
        .filter("complete")
        .select("harvest_id", *schemas.CHANNELS.columns)
    )


def extract_video_ids(count: int | None = VIDEOS_PER_HARVEST) -> Column:
    """Extract the first ``count`` video IDs (all if None) from a parsed playlist page. Missing IDs are null."""
    video_ids = F.col("items.contentDetails.videoId")
    return video_ids if count is None else F.slice(video_ids, 1, count)


def playlist_answers(
    responses_df: DataFrame, count: int = VIDEOS_PER_HARVEST
) -> DataFrame:
    """Return each successfully fetched first playlist page, with up to ``count`` IDs in ``video_ids``."""
    successful_df = answers(
        filter_first_pages(responses_df),
        schemas.PLAYLIST_BODY,
        REQUEST_KEY_COLUMNS,
        video_ids=extract_video_ids(count),
    )
    return successful_df.select(
        "harvest_id", F.col("request_key").alias("playlist_id"), "video_ids"
    )


def playlist_records(
    responses_df: DataFrame, count: int = VIDEOS_PER_HARVEST
) -> DataFrame:
    """Return one row per playlist video included in a harvest, with its position in the playlist."""
    return playlist_answers(responses_df, count).select(
        "harvest_id",
        "playlist_id",
        F.posexplode("video_ids").alias("item_pos", "video_id"),
    )


def extract_video_counters() -> dict[str, Column]:
    """Extract the counters from a parsed video response as strings."""
    statistics = first_item()["statistics"]
    return {
        "comment_count": counter_text_or_zero(statistics["commentCount"]),
        "view_count": counter_text_or_zero(statistics["viewCount"]),
        "like_count": counter_text_or_zero(statistics["likeCount"]),
        "favorite_count": counter_text_or_zero(statistics["favoriteCount"]),
    }


def is_available() -> Column:
    """Check whether the video is available. The API returns no items for private or deleted videos."""
    return F.size("items") > 0


def video_answers(responses_df: DataFrame) -> DataFrame:
    """Return each successful video call's fields, ``available`` flag and any validation failure (``fault``)."""
    item = first_item()
    snippet = item["snippet"]
    iso_duration = item["contentDetails"]["duration"]
    required_fields = {
        "video_name": snippet["title"],
        "video_description": snippet["description"],
        "published_at": snippet["publishedAt"],
        "thumbnail": snippet["thumbnails"]["default"]["url"],
    }
    counters = extract_video_counters()
    is_complete = all_not_null(
        [*required_fields.values(), item["statistics"], iso_duration]
    )
    failure_reason = F.when(~is_complete, "video_incomplete").when(
        ~is_duration(iso_duration), "bad_duration"
    )
    successful_df = answers(
        filter_first_pages(responses_df),
        schemas.VIDEO_BODY,
        REQUEST_KEY_COLUMNS,
        **required_fields,
        **counters,
        video_statistics=counters["comment_count"],
        duration=format_duration(iso_duration),
        duration_seconds=duration_seconds(iso_duration),
        caption_status=item["contentDetails"]["caption"],
        available=is_available(),
        fault=F.when(is_available(), failure_reason),
    )
    return successful_df.withColumnRenamed("request_key", "video_id").drop(
        "answered_at"
    )


def video_records(responses_df: DataFrame) -> DataFrame:
    """Return one record per valid, available video. The ID comes from the request; counters remain strings."""
    valid_df = video_answers(responses_df).filter("available AND fault IS NULL")
    return valid_df.select("harvest_id", *schemas.VIDEO_FIELDS)


def comment_record(item: Column) -> Column:
    """Return a thread's top-level comment as a struct, or null if any of its four fields is missing."""
    comment = item["snippet"]["topLevelComment"]
    fields = {
        "comment_id": comment["id"],
        "comment_text": comment["snippet"]["textDisplay"],
        "comment_author": comment["snippet"]["authorDisplayName"],
        "comment_published_date": comment["snippet"]["publishedAt"],
    }
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.when(all_not_null(fields.values()), record)
