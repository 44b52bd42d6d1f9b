"""Jobs that rewrite tables. Each rewrite is atomic: readers see either the old or the new version."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.harvest.paging import comment_pages, get_requested_listings
from channelmill.lake.snapshots import (
    extract_channel_snapshots,
    extract_video_snapshots,
)
from channelmill.schemas import TableSpec
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import Scratch, materialize
from channelmill.sources.table import Partitioning, open_existing_table
from channelmill.sources.warehouse import Warehouse
from channelmill.warehouse import erasing, refreshing

log = logging.getLogger(__name__)


def compact_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Rewrite the lake, deduplicated by ``harvest_id`` and partitioned by ``harvest_month``.

    Rebalancing produces evenly sized files even when months are skewed. Later appends use the same
    partitioning. Returns the compacted lake with ``harvest_month``, which supports partition pruning.
    """
    table = open_existing_table(spark, lake, schemas.LAKE)
    documents = table.read().dropDuplicates(["harvest_id"])
    key = table.partitioning.key if table.partitioning else ()
    partitioning = Partitioning(
        "harvest_month", "trunc(date(harvested_at), 'month')", key
    )
    table.replace(
        documents.select("*", partitioning.column).hint("rebalance", partitioning.name),
        partitioning,
    )
    return table.read_partitions()


def _refresh_table(snapshots: DataFrame, warehouse: str, spec: TableSpec) -> DataFrame:
    table = Warehouse(snapshots.sparkSession, warehouse).table(spec)
    merged = materialize(refreshing.merge_latest(snapshots, table.read(), spec))
    table.replace(merged)
    return merged


def refresh_channels(spark: SparkSession, lake: str, warehouse: str) -> DataFrame:
    """Upsert each channel's latest valid snapshot into the warehouse.

    Returns the full table with the ``action`` taken on each row.
    """
    snapshots = extract_channel_snapshots(
        open_existing_table(spark, lake, schemas.LAKE).read()
    )
    return _refresh_table(snapshots, warehouse, schemas.CHANNELS)


def refresh_videos(spark: SparkSession, lake: str, warehouse: str) -> DataFrame:
    """Upsert each video's latest valid snapshot into the warehouse.

    Returns the full table with the ``action`` taken on each row.
    """
    snapshots = extract_video_snapshots(
        open_existing_table(spark, lake, schemas.LAKE).read()
    )
    return _refresh_table(snapshots, warehouse, schemas.VIDEOS)


def sync_comments(spark: SparkSession, responses: str, warehouse: str) -> DataFrame:
    """Sync stored comments with each video's latest complete listing: insert, update and delete.

    Returns the changes. If there are none, the table is not rewritten.
    """
    comment_responses = Dataset(spark, responses).responses_of("comment")
    table = Warehouse(spark, warehouse).table(schemas.COMMENTS)
    with Scratch(spark) as scratch:
        pages = scratch.materialize(comment_pages(comment_responses))
        changes = materialize(
            refreshing.compute_comment_changes(
                get_requested_listings(comment_responses), pages, table.read()
            )
        )
    if not changes.isEmpty():
        table.replace(
            refreshing.apply_changes(table.read(), changes, schemas.COMMENTS.key)
        )
    return changes


def purge_unavailable_videos(
    spark: SparkSession, responses: str, warehouse: str
) -> DataFrame:
    """Delete videos that are no longer available on the platform, along with their comments.

    Comments are deleted first, so an interruption leaves no orphans. The ids come from the responses
    rather than either table, so a rerun completes a partial purge. Returns deleted row counts per video.
    """
    videos, comments = map(
        Warehouse(spark, warehouse).table, (schemas.VIDEOS, schemas.COMMENTS)
    )
    unavailable = refreshing.find_unavailable_videos(
        Dataset(spark, responses).responses_of("video")
    )
    purge_counts = materialize(
        refreshing.count_rows_to_purge(unavailable, videos.read(), comments.read())
    )
    for table, count_column in (
        (comments, "comments_deleted"),
        (videos, "videos_deleted"),
    ):
        videos_to_purge = purge_counts.filter(F.col(count_column) > 0)
        if not videos_to_purge.isEmpty():
            table.replace(refreshing.exclude_videos(table.read(), videos_to_purge))
    return purge_counts


def erase_authors(
    spark: SparkSession, authors: str, lake: str, warehouse: str
) -> list[str]:
    """Erase all comments by the authors in the ``authors`` table from the lake and the warehouse.

    A comment is also erased if its id appears under a listed author anywhere. Those ids are persisted
    first, so none are lost if the run fails between tables. Jobs never physically delete data, so the
    superseded files still contain the comments. Returns their directories for the owner to delete.
    """
    lake_table = open_existing_table(spark, lake, schemas.LAKE)
    target = Warehouse(spark, warehouse)
    comments = target.table(schemas.COMMENTS)
    erased_ids = target.erased_comments()
    quarantine = target.quarantine()
    with Scratch(spark) as scratch:
        authors_to_erase = scratch.materialize(
            open_existing_table(spark, authors, schemas.AUTHORS).read().distinct()
        )
        comment_ids = erasing.find_comment_ids_by_authors(
            lake_table.read(), comments.read(), authors_to_erase
        )
        erased_ids.append(
            comment_ids.join(erased_ids.read(), "comment_id", "left_anti")
        )
        lake_table.replace(
            erasing.erase_from_documents(
                lake_table.read(), authors_to_erase, erased_ids.read()
            )
        )
        comments.replace(
            erasing.erase_from_comments(
                comments.read(), authors_to_erase, erased_ids.read()
            )
        )
        if quarantine.exists:
            quarantine.replace(
                erasing.erase_from_quarantine(quarantine.read(), authors_to_erase)
            )
    retired_paths = [
        path
        for table in (lake_table, comments, quarantine)
        for path in table.retired_paths()
    ]
    log.warning(
        "The erased comments stay on disk until these folders are deleted: %s",
        ", ".join(retired_paths),
    )
    return retired_paths
