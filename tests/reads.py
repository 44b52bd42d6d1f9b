"""Helpers for inspecting a job's Parquet scans using Spark's final query plans and SQL metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from channelmill.session import session_settings


class Scan(NamedTuple):
    """An executed Parquet scan: its plan node description and the number of files and rows read."""

    description: str
    files: int
    rows: int


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[Scan]]:
    """Yield a list that is populated on exit with the scans of all queries executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    scans, previous_ids = [], get_execution_ids()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield scans
    for execution_id in sorted(get_execution_ids() - previous_ids):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toList())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                metrics = {
                    metric.name(): metric_values.get(metric.accumulatorId(), "0")
                    for metric in as_java(node.metrics())
                }
                counts = (
                    metrics[f"number of {suffix}"].replace(",", "")
                    for suffix in ("files read", "output rows")
                )
                scans.append(Scan(node.desc(), *map(int, counts)))


def filter_scans(scans: list[Scan], *substrings: str) -> list[Scan]:
    """Return scans whose description contains all the substrings, such as path fragments or column names."""
    return [
        scan
        for scan in scans
        if all(substring in scan.description for substring in substrings)
    ]
