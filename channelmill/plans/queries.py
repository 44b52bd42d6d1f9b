"""Sandbox runs: run each job on a copy of a data directory's tables and return the result.

The copies are stored in the shared directory. Only ``load_sql_database`` and ``reports_from_database``
write elsewhere, to the database configured in the session.
"""

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext, suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from channelmill import schemas
from channelmill.functions.numbers import zero_if_null
from channelmill.functions.times import timestamp_lit
from channelmill.lake.snapshots import (
    channel_field,
    document_size_exprs,
    unnest,
    project_video_fields,
)
from channelmill.operators.keyed import union_all
from channelmill.operators.ordered import SlicedGroups
from channelmill.plans import end_to_end, importing, lake_building, maintenance
from channelmill.schemas import CHANNELS, COMMENTS, PLAYLISTS, VIDEOS, TableSpec
from channelmill.session import run_concurrently
from channelmill.sources.database import Database, embedded_database
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import (
    keeps_result_only,
    materialize,
    new_scratch_path,
    temporary_results,
)
from channelmill.sources.table import Table
from channelmill.sources.warehouse import (
    Warehouse,
    read_catalog_tables,
    create_sandbox_warehouse,
)
from channelmill.warehouse.relations import with_channel

# Each table's source columns for the overview's parent key, label and view count.
_OVERVIEW_COLUMNS = {
    "channels": ("NULL", "channel_name", "views"),
    "playlists": ("channel_id", "NULL", "NULL"),
    "videos": ("playlist_id", "video_name", "view_count"),
    "comments": ("video_id", "comment_text", "NULL"),
}
# Common schema for the union of all reports, and the column that each non-count report label maps to.
_REPORT_COLUMN_TYPES = {
    "video_id": "string",
    "video_name": "string",
    "channel_name": "string",
    "published_at": "string",
    "amount": "bigint",
    "avg_duration_in_minutes": "double",
}
_REPORT_COLUMN_ALIASES = {
    "Video ID": "video_id",
    "Video Name": "video_name",
    "Channel Name": "channel_name",
    "Published At": "published_at",
    "Average duration (in mins)": "avg_duration_in_minutes",
}
_RANKED_REPORT_NUMBERS = (2, 3, 5, 10)
# Each table's text column whose length verifies that a reader received the values, not just the row count.
_MEASURED_TEXT_COLUMNS = dict(
    zip(_OVERVIEW_COLUMNS, ("channel_name", "channel_id", "video_name", "comment_text"))
)
_SERVED_STATS_SCHEMA = schemas.make_struct(
    stage=schemas.INT,
    route=schemas.TEXT,
    table_name=schemas.TEXT,
    row_count=schemas.LONG,
    distinct_keys=schemas.LONG,
    text_length=schemas.LONG,
    column_names=ArrayType(schemas.TEXT),
)


def build_overview(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the four warehouse tables into one DataFrame of ``table_name``, ``row_key`` and ``columns``.

    The available columns are ``parent_key``, ``label``, ``view_count`` and ``harvest_id``.
    """

    def project_table(spec: TableSpec) -> DataFrame:
        df = tables[spec.name]
        parent_column, label_column, views_column = _OVERVIEW_COLUMNS[spec.name]
        return df.selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_key",
            f"string({parent_column}) AS parent_key",
            f"string({label_column}) AS label",
            f"bigint({views_column}) AS view_count",
            (
                "harvest_id"
                if "harvest_id" in df.columns
                else "bigint(NULL) AS harvest_id"
            ),
        )

    return union_all(map(project_table, schemas.WAREHOUSE_TABLES)).select(
        "table_name", "row_key", *columns
    )


def build_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lake from the landed responses and flatten it to one row per comment or childless parent."""
    sandbox_path = new_scratch_path(spark, "lake")
    lake_building.build_lake(
        spark, folder, f"{sandbox_path}/lake", f"{sandbox_path}/rejects"
    )
    video_columns = [
        "video_id",
        "video_name",
        "view_count",
        "duration",
        "duration_seconds",
        "comments",
    ]
    return (
        Table(spark, f"{sandbox_path}/lake", schemas.LAKE)
        .read()
        .select(
            "harvest_id",
            "harvested_at",
            *map(channel_field, ("channel_id", "channel_name", "playlist_id")),
            F.posexplode_outer(project_video_fields(video_columns)).alias(
                "video_pos", "video"
            ),
        )
        .select("*", "video.*")
        .select("*", F.posexplode_outer("comments").alias("comment_pos", "comment"))
        .withColumns(
            {
                "comment_id": F.col("comment.Comment_Id"),
                "comment_text": F.col("comment.Comment_Text"),
            }
        )
        .drop("video", "comments", "comment")
    )


class _SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a migration."""


def harvest_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline and return the resulting warehouse's videos with their channels."""
    dataset = Dataset(spark, folder)
    sandbox_path = new_scratch_path(spark, "chain")
    warehouse, lake = run_concurrently(
        spark,
        lambda: create_sandbox_warehouse(dataset),
        lambda: dataset.lake_table.copy_to(f"{sandbox_path}/lake"),
    )
    videos = end_to_end.harvest_to_reports(
        spark, folder, lake.path, warehouse.location, f"{sandbox_path}/reports"
    )
    warehouse_tables = warehouse.read()
    return with_channel(videos, warehouse_tables.channels, "channel_name").select(
        "video_id",
        "channel_id",
        "video_name",
        "channel_name",
        "published_at",
        "view_count",
        "like_count",
        "duration_seconds",
        "comments_held",
    )


def _open_sandbox_database(spark: SparkSession) -> AbstractContextManager[Database]:
    configured_db = Database.from_settings(spark)
    return nullcontext(configured_db) if configured_db else embedded_database(spark)


def import_document_export(spark: SparkSession, folder: str) -> DataFrame:
    """Import a document store's export into the lake and flatten it to one row per comment or childless parent."""
    dataset = Dataset(spark, folder)
    lake_path = dataset.lake_table.copy_to(
        f"{new_scratch_path(spark, 'imported')}/lake"
    ).path
    importing.import_document_export(spark, dataset.document_export.path, lake_path)
    videos = project_video_fields(
        ["video_id", "video_statistics", "like_count", "duration_seconds", "comments"]
    )
    return (
        Table(spark, lake_path)
        .read()
        .join(
            importing.open_imported_objects_table(spark, lake_path).read(), "harvest_id"
        )
        .select(
            "object_id",
            "harvest_id",
            "harvested_at",
            *map(channel_field, ("channel_id", "channel_name")),
            F.array_size("videos").alias("videos_listed"),
            F.posexplode_outer(videos).alias("video_pos", "video"),
        )
        .select("*", "video.*", F.array_size("video.comments").alias("comments_listed"))
        .select("*", F.posexplode_outer("comments").alias("comment_pos", "comment"))
        .withColumns(
            {
                "comment_id": F.col("comment.Comment_Id"),
                "comment_text": F.col("comment.Comment_Text"),
            }
        )
        .withColumnRenamed("duration_seconds", "total_time")
        .drop("video", "comments", "comment")
    )


def compact_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the lake by harvest month and return each document's video and comment counts."""
    lake = Dataset(spark, folder).lake_table.copy_to(
        f"{new_scratch_path(spark, 'compacted')}/lake"
    )
    compacted = maintenance.compact_lake(spark, lake.path).withColumns(
        document_size_exprs()
    )
    return compacted.select(
        "harvest_id",
        "harvest_month",
        channel_field("channel_id"),
        "video_count",
        "comment_count",
    )


def upsert_latest_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each channel's latest snapshot and return the channel table with the action for each row."""
    dataset = Dataset(spark, folder)
    return maintenance.refresh_channels(
        spark,
        dataset.lake_table.path,
        create_sandbox_warehouse(dataset, [CHANNELS]).location,
    )


def upsert_latest_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each video's latest snapshot and return the video table with the action for each row."""
    dataset = Dataset(spark, folder)
    return maintenance.refresh_videos(
        spark,
        dataset.lake_table.path,
        create_sandbox_warehouse(dataset, [VIDEOS]).location,
    )


def sync_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Sync stored comments with each video's latest complete listing and return the changes."""
    warehouse = create_sandbox_warehouse(Dataset(spark, folder), [COMMENTS])
    return maintenance.sync_comments(spark, folder, warehouse.location)


def purge_unavailable_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Delete unavailable videos and their comments, and return deleted row counts per video."""
    warehouse = create_sandbox_warehouse(Dataset(spark, folder), [VIDEOS, COMMENTS])
    return maintenance.purge_unavailable_videos(spark, folder, warehouse.location)
