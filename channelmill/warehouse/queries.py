"""Queries that check or export the warehouse of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.lake.snapshots import unnest
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import temporary_results
from channelmill.sources.table import save_result
from channelmill.warehouse import auditing, nesting


def warehouse_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with a missing or shared parent, which reports would drop or duplicate."""
    return auditing.find_integrity_violations(Dataset(spark, folder).stored)


def quarantined_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshots a migration quarantines, and whether their id still ends up in the warehouse."""
    dataset = Dataset(spark, folder)
    return auditing.find_quarantine_losses(unnest(dataset.lake), dataset.stored)


def harvest_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's stored video and comment counts with the totals reported by the platform."""
    dataset = Dataset(spark, folder)
    return auditing.compute_coverage(dataset.channels, dataset.videos, dataset.comments)


def nest_warehouse_documents(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write nested video documents, each with its channels and a page of up to 5,000 comments."""
    with temporary_results(spark):
        dataset = Dataset(spark, folder)
        documents = nesting.video_documents(
            dataset.channels, dataset.videos, dataset.comments
        )
        return save_result(documents, "video_documents", output_path)
