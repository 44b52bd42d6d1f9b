"""Identify the API calls still needed to complete interrupted or failed harvests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.harvest.answers import CALL_KEY_COLUMNS
from channelmill.harvest.paging import LISTING_KEY_COLUMNS, get_comment_page_progress
from channelmill.harvest.records import channel_answers, playlist_answers, video_answers
from channelmill.operators.keyed import union_all
from channelmill.sources.dataset import Responses
from channelmill.sources.scratch import materialize


def _get_distinct_requests(df: DataFrame, request_key: Column) -> DataFrame:
    return df.select("harvest_id", request_key.alias("request_key")).dropna().distinct()


def _join_responses(
    requests_df: DataFrame, successful_df: DataFrame, key_column: str, value_column: str
) -> DataFrame:
    """Left join requests to responses, adding an ``answered`` flag and the column that drives follow-up requests."""
    lookup_df = successful_df.select(
        "harvest_id",
        F.col(key_column).alias("request_key"),
        value_column,
        F.lit(True).alias("answered"),
    )
    return materialize(requests_df.join(lookup_df, list(LISTING_KEY_COLUMNS), "left"))


def _call_columns(kind: str, page_no: Column) -> list[Column | str]:
    return [
        "harvest_id",
        F.lit(kind).alias("kind"),
        "request_key",
        page_no.alias("page_no"),
    ]


def find_missing_calls(responses: Responses) -> DataFrame:
    """Find required calls with no successful response by following references in the responses received so far."""
    requests_df = _get_distinct_requests(responses.channel, F.col("request_key"))
    channels_df = _join_responses(
        requests_df, channel_answers(responses.channel), "channel_id", "playlist_id"
    )
    requests_df = _get_distinct_requests(channels_df, F.col("playlist_id"))
    playlists_df = _join_responses(
        requests_df, playlist_answers(responses.playlist), "playlist_id", "video_ids"
    )
    requests_df = _get_distinct_requests(playlists_df, F.explode("video_ids"))
    videos_df = _join_responses(
        requests_df, video_answers(responses.video), "video_id", "available"
    )

    missing_first_page_dfs = [
        required_df.filter(F.col("answered").isNull()).select(
            *_call_columns(kind, F.lit(0))
        )
        for kind, required_df in (
            ("channel", channels_df),
            ("playlist", playlists_df),
            ("video", videos_df),
        )
    ]
    missing_comment_pages_df = (
        videos_df.filter("available")
        .join(
            get_comment_page_progress(responses.comment),
            list(LISTING_KEY_COLUMNS),
            "left",
        )
        .filter(~F.col("finished").eqNullSafe(True))
        .select(*_call_columns("comment", zero_if_null("pages_read")))
    )
    return union_all([*missing_first_page_dfs, missing_comment_pages_df])


def refetch_list(responses: Responses) -> DataFrame:
    """Return the calls from ``find_missing_calls``, each with its attempt count and the latest attempt's error."""
    join_keys = ["harvest_id", "kind", "request_key", "page_no"]
    attempts_df = union_all(
        df.select(F.lit(kind).alias("kind"), *CALL_KEY_COLUMNS, "fetched_at", "error")
        for kind, df in responses._asdict().items()
    )
    attempt_stats_df = attempts_df.groupBy(*join_keys).agg(
        F.count_distinct("fetched_at").alias("attempts"),
        F.max_by("error", "fetched_at").alias("last_error"),
    )
    return (
        find_missing_calls(responses)
        .join(attempt_stats_df, join_keys, "left")
        .withColumn("attempts", zero_if_null("attempts"))
    )
