"""Join a harvest's responses (channel, uploads playlist, videos) and validate the harvest.

Loading a harvest into the lake is all-or-nothing: any failure in the channel, playlist or video
responses rejects it. Comment failures and unreferenced responses do not cause rejection.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.harvest.paging import get_paging_failures
from channelmill.harvest.records import channel_answers, playlist_answers, video_answers
from channelmill.operators.keyed import first_per_key, union_all
from channelmill.sources.dataset import Responses


def _list_harvests(responses: Responses, harvest_ids: DataFrame | None) -> DataFrame:
    """Return every harvest with at least one row and its requested channel ID (the minimum, if there are several)."""
    request_dfs = [responses.channel.select("harvest_id", "request_key")]
    source_dfs = (
        (responses.playlist, responses.video, responses.comment)
        if harvest_ids is None
        else (harvest_ids,)
    )
    for source_df in source_dfs:
        request_dfs.append(
            source_df.select(
                "harvest_id", F.lit(None).cast("string").alias("request_key")
            )
        )
    return (
        union_all(request_dfs)
        .groupBy("harvest_id")
        .agg(F.min("request_key").alias("channel_id"))
    )


def _build_failure_struct(key_column: str, reason: Column | str) -> Column:
    return F.struct(
        F.col(key_column).alias("request_key"), F.lit(reason).alias("reason")
    )


def link_responses(
    responses: Responses, harvest_ids: DataFrame | None = None
) -> DataFrame:
    """Join responses into one row per harvest and listed video, with channel and video fields.

    ``item_pos`` is the position in the playlist. A harvest with no videos keeps one row, with
    null video fields. ``fault`` holds the row's first failure, in channel, playlist, video order.
    Pass the ``harvest_ids`` of all responses, if already known, to avoid scanning for them.
    """
    listing_failure = (
        F.when(
            F.col("complete").isNull(),
            _build_failure_struct("channel_id", "channel_unanswered"),
        )
        .when(
            ~F.col("complete"),
            _build_failure_struct("channel_id", "channel_incomplete"),
        )
        .when(
            F.col("video_ids").isNull(),
            _build_failure_struct("playlist_id", "playlist_unanswered"),
        )
        .when(
            F.exists("video_ids", F.isnull),
            _build_failure_struct("playlist_id", "playlist_incomplete"),
        )
    )
    playlist_items_df = (
        _list_harvests(responses, harvest_ids)
        .join(channel_answers(responses.channel), ["harvest_id", "channel_id"], "left")
        .join(
            playlist_answers(responses.playlist), ["harvest_id", "playlist_id"], "left"
        )
        .withColumn("listing_fault", listing_failure)
        .select("*", F.posexplode_outer("video_ids").alias("item_pos", "video_id"))
        .drop("complete", "video_ids")
    )
    is_response_missing = F.col("item_pos").isNotNull() & F.col("available").isNull()
    video_failure = F.when(
        is_response_missing, _build_failure_struct("video_id", "video_unanswered")
    ).when(
        F.col("fault").isNotNull(), _build_failure_struct("video_id", F.col("fault"))
    )
    return (
        playlist_items_df.join(
            video_answers(responses.video), ["harvest_id", "video_id"], "left"
        )
        .withColumn("fault", F.coalesce("listing_fault", video_failure))
        .withColumnRenamed("answered_at", "harvested_at")
        .drop("listing_fault")
    )


def get_rejected_harvests(linked_df: DataFrame) -> DataFrame:
    """Return one row per rejected harvest, with the reason and request key of its first failure."""
    failures_df = linked_df.filter(F.col("fault").isNotNull()).select(
        "harvest_id", "item_pos", "fault.*"
    )
    return first_per_key(failures_df, ["harvest_id"], ["item_pos"]).drop("item_pos")


def get_accepted_harvests(linked_df: DataFrame) -> DataFrame:
    """Return the linked rows of harvests with no failures.

    ``video_pos`` is the zero-based index among available videos and is null on other rows. The
    window partitions are bounded because a harvest has at most ``VIDEOS_PER_HARVEST`` rows.
    """
    harvest_window = Window.partitionBy("harvest_id")
    running_available_count = F.count_if("available").over(
        harvest_window.orderBy("item_pos")
    )
    return (
        linked_df.withColumn("faults", F.count("fault").over(harvest_window))
        .withColumn(
            "video_pos",
            F.when(F.col("available"), running_available_count - 1).cast("int"),
        )
        .filter(F.col("faults") == 0)
        .drop("fault", "faults", "available", "item_pos")
    )


def get_accepted_videos(accepted_df: DataFrame) -> DataFrame:
    """Filter the output of ``get_accepted_harvests`` to the videos included in a document."""
    return accepted_df.filter(F.col("video_pos").isNotNull())


def get_all_rejects(linked_df: DataFrame, comment_pages_df: DataFrame) -> DataFrame:
    """Return rejected harvests (``fatal``) and accepted videos whose comment pagination failed (non-fatal)."""
    listings_df = (
        get_accepted_videos(get_accepted_harvests(linked_df))
        .select("harvest_id", "video_id")
        .distinct()
    )
    paging_failures_df = get_paging_failures(listings_df, comment_pages_df).select(
        "harvest_id",
        F.col("video_id").alias("request_key"),
        "reason",
        F.lit(False).alias("fatal"),
    )
    return (
        get_rejected_harvests(linked_df)
        .withColumn("fatal", F.lit(True))
        .unionByName(paging_failures_df)
    )
