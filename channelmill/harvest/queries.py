"""Queries over the raw API responses in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.harvest import drift, linking, paging, records, refetch
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import temporary_results
from channelmill.sources.table import save_result


def parse_channel_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one flat record per complete channel response."""
    return records.channel_records(Dataset(spark, folder).responses_of("channel"))


def list_playlist_videos(
    spark: SparkSession, folder: str, count: int = records.VIDEOS_PER_HARVEST
) -> DataFrame:
    """Return the first ``count`` videos (50 by default) on the first page of each harvest's playlist."""
    return records.playlist_records(
        Dataset(spark, folder).responses_of("playlist"), count
    )


def list_full_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the videos on all reachable pages of each playlist, and whether the listing is complete."""
    return paging.get_full_playlists(Dataset(spark, folder).responses_of("playlist"))


def parse_video_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one flat record per valid video response, with its duration as HH:MM:SS and in seconds."""
    return records.video_records(Dataset(spark, folder).responses_of("video"))


def read_comment_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's comments, numbered in page order, up to the end of the listing or its first failure."""
    return paging.listed_comments(
        paging.comment_pages(Dataset(spark, folder).responses_of("comment"))
    )


def comment_paging_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page number, reason and retained comment count for each comment pagination failure."""
    responses_df = Dataset(spark, folder).responses_of("comment")
    pages_df = paging.comment_pages(responses_df, with_values=False)
    return paging.get_paging_failures(
        paging.get_requested_listings(responses_df), pages_df
    )


def harvest_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a table of the harvests rejected from the lake, each with its first failure."""
    linked_df = linking.link_responses(Dataset(spark, folder).responses)
    return save_result(
        linking.get_rejected_harvests(linked_df), "harvest_rejects", output
    )


def refetch_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a table of the API calls that the fetcher must retry."""
    with temporary_results(spark):
        return save_result(
            refetch.refetch_list(Dataset(spark, folder).responses),
            "refetch_list",
            output,
        )


def response_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON paths and types in the raw responses to detect added or removed fields and type changes."""
    return drift.profile_schema_drift(Dataset(spark, folder).responses)
