"""End-to-end pipeline: responses to lake, lake to warehouse, warehouse to reports."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.plans.lake_building import build_lake
from channelmill.plans.migration import migrate
from channelmill.plans.publishing import publish_reports
from channelmill.reports.standard import VIDEO_COLUMNS
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import materialize
from channelmill.warehouse.relations import with_stored_comment_count


def harvest_to_reports(
    spark: SparkSession,
    responses: str,
    lake: str,
    warehouse: str,
    reports: str,
    since: int | None = None,
) -> DataFrame:
    """Build the lake, migrate it into the warehouse and publish the ten reports.

    Rejected harvests are written to ``<warehouse>/rejects``. Each stage derives its pending work from
    storage, so an interrupted job can be rerun. Returns the videos used by the reports, with their
    ``VIDEO_COLUMNS`` and the ``comments_held`` count, which is computed once for all consumers.
    """
    build_lake(spark, responses, lake, rejects=f"{warehouse}/rejects", since=since)
    migrate(spark, lake, warehouse)
    warehouse_tables = Dataset(spark, warehouse).stored
    videos = materialize(
        with_stored_comment_count(
            warehouse_tables.videos.select(*VIDEO_COLUMNS), warehouse_tables.comments
        )
    )
    publish_reports(spark, warehouse_tables._replace(videos=videos), reports)
    return videos
