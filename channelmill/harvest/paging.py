"""Traverse paginated listings (comments and playlists) from page 0 to the last page or first failure.

Page n is reachable if and only if all n preceding pages continue to the next. This reduces to a
running count, so a listing's pages need not be processed sequentially or by a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmill import schemas
from channelmill.functions.numbers import zero_if_null
from channelmill.harvest.answers import answers
from channelmill.harvest.records import comment_record, extract_video_ids
from channelmill.operators.joins import join_skewed
from channelmill.operators.ordered import SlicedGroups

LISTING_KEY_COLUMNS = ("harvest_id", "request_key")
PAGES_PER_SLICE = 256


def _get_successful_pages(
    responses_df: DataFrame, body_schema: StructType, entries: Column
) -> DataFrame:
    # A single struct keeps the aggregate identical for all consumers, so each body is parsed only once.
    page = F.struct(
        entries.alias("entries"), F.col("nextPageToken").isNotNull().alias("has_next")
    )
    successful_df = answers(
        responses_df.filter(F.col("page_no") >= 0), body_schema, page=page
    )
    return successful_df.select(*LISTING_KEY_COLUMNS, "page_no", "page.*")


def _get_reachable_pages(pages_df: DataFrame, can_continue: Column) -> DataFrame:
    """Return the pages reachable from page 0, each with the total number of entries on preceding pages."""
    running_totals_df = SlicedGroups.by_number(
        pages_df, LISTING_KEY_COLUMNS, "page_no", PAGES_PER_SLICE
    ).look_back(
        totals={
            "pages_passed": can_continue.cast("int"),
            "entries_before": F.size("entries"),
        }
    )
    return running_totals_df.filter(F.col("pages_passed") == F.col("page_no")).drop(
        "pages_passed"
    )


def comment_pages(responses_df: DataFrame, with_values: bool = True) -> DataFrame:
    """Return the comment pages reachable from page 0.

    A page is ``broken`` if it contains an incomplete comment. Its ``entries`` are truncated before
    that comment, and later pages are excluded. Jobs that only count comments set ``with_values``
    to False to avoid shuffling comment text.
    """
    entries = F.transform("items", comment_record)
    if not with_values:
        entries = F.transform(entries, lambda entry: F.when(entry.isNotNull(), True))
    pages_df = _get_successful_pages(responses_df, schemas.COMMENT_BODY, entries)
    first_null_pos = F.array_position(F.transform("entries", F.isnull), True).cast(
        "int"
    )
    has_incomplete_comment = F.col("gap") > 0
    valid_entries = F.when(
        has_incomplete_comment, F.slice("entries", 1, F.col("gap") - 1)
    ).otherwise(F.col("entries"))
    truncated_df = pages_df.withColumn("gap", first_null_pos).withColumns(
        {"broken": has_incomplete_comment, "entries": valid_entries}
    )
    reachable_df = _get_reachable_pages(
        truncated_df.drop("gap"), F.col("has_next") & ~F.col("broken")
    )
    return reachable_df.withColumnRenamed("request_key", "video_id")


def listed_comments(pages_df: DataFrame) -> DataFrame:
    """Explode ``comment_pages`` into one row per comment, with its zero-based position across pages."""
    entries_df = pages_df.select(
        "harvest_id", "video_id", "entries_before", F.posexplode("entries")
    )
    position = (F.col("entries_before") + F.col("pos")).cast("int")
    return entries_df.select(
        "harvest_id", "video_id", position.alias("comment_pos"), "col.*"
    )


def get_requested_listings(responses_df: DataFrame) -> DataFrame:
    """Return the distinct harvest and video pairs with at least one recorded comment request."""
    return responses_df.select(
        "harvest_id", F.col("request_key").alias("video_id")
    ).distinct()


def listing_outcomes(listings_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return the pagination outcome for each harvest and video in ``listings_df``, based on ``comment_pages``.

    ``reason`` is null if the listing was read completely. Otherwise it identifies the failure, and
    ``page_no`` is the page where it occurred.
    """
    page_summary_df = pages_df.groupBy("harvest_id", "video_id").agg(
        F.max("page_no").alias("last_page"),
        F.bool_or("broken").alias("broken"),
        F.bool_and("has_next").alias("has_next"),
        F.sum(F.size("entries")).alias("comments_kept"),
    )
    has_incomplete_comment = F.col("broken")
    last_page = F.col("last_page")
    is_page_missing = last_page.isNull() | F.col("has_next")
    return listings_df.join(page_summary_df, ["harvest_id", "video_id"], "left").select(
        "harvest_id",
        "video_id",
        F.when(has_incomplete_comment, last_page)
        .otherwise(zero_if_null(last_page + 1))
        .alias("page_no"),
        F.when(has_incomplete_comment, "comment_incomplete")
        .when(is_page_missing, "page_unanswered")
        .alias("reason"),
        zero_if_null("comments_kept").alias("comments_kept"),
    )


def get_paging_failures(listings_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return the ``listing_outcomes`` of listings whose pagination failed."""
    return listing_outcomes(listings_df, pages_df).filter(F.col("reason").isNotNull())


def get_comment_page_progress(responses_df: DataFrame) -> DataFrame:
    """Return each comment listing's pagination progress, following page tokens regardless of page content.

    ``pages_read`` counts consecutive pages from page 0; ``finished`` is true if they include the final page.
    """
    pages_df = _get_successful_pages(
        responses_df, schemas.COMMENT_BODY, F.array().cast("array<string>")
    )
    return (
        _get_reachable_pages(pages_df, F.col("has_next"))
        .groupBy(*LISTING_KEY_COLUMNS)
        .agg(
            (F.max("page_no") + 1).alias("pages_read"),
            (~F.bool_and("has_next")).alias("finished"),
        )
    )


def get_full_playlists(responses_df: DataFrame) -> DataFrame:
    """Return the distinct videos on each playlist's reachable pages, and whether the listing is complete."""
    successful_df = _get_successful_pages(
        responses_df, schemas.PLAYLIST_BODY, extract_video_ids(count=None)
    )
    pages_df = _get_reachable_pages(successful_df, F.col("has_next"))
    completion_df = pages_df.groupBy(*LISTING_KEY_COLUMNS).agg(
        (~F.bool_and("has_next")).alias("complete")
    )
    videos_df = (
        pages_df.select(
            *LISTING_KEY_COLUMNS,
            "entries_before",
            F.posexplode("entries").alias("pos", "video_id")
        )
        .filter(F.col("video_id").isNotNull())
        .groupBy(*LISTING_KEY_COLUMNS, "video_id")
        .agg(
            F.min(F.col("entries_before") + F.col("pos"))
            .cast("int")
            .alias("first_pos"),
            F.count("*").alias("times_listed"),
        )
    )
    return join_skewed(videos_df, completion_df, LISTING_KEY_COLUMNS).withColumnRenamed(
        "request_key", "playlist_id"
    )
