"""Helpers for reading landed files as streams and processing them in micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from channelmill import schemas
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import union_all
from channelmill.session import session_settings
from channelmill.sources.filesystem import Location
from channelmill.sources.landing import (
    CORRUPT_LINES_SCHEMA,
    select_lines_with_file_name,
    parse_envelopes,
)
from channelmill.sources.scratch import temporary_results
from channelmill.sources.table import Table

AppendFn = Callable[[Table, DataFrame], None]

# State is never evicted, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, input format, trigger and rate limit settings for a stream.

    Without an ``interval`` (such as ``"1 minute"``) the stream processes the available files and stops.
    ``partitions`` overrides the session's number of shuffle partitions for this stream. A stateful
    stream keeps the number from its first run, and writes one file per partition and batch.
    With ``json_lines``, responses are read from the fetcher's raw JSON Lines instead of from Parquet.
    Corrupt lines are then written to the table ``<checkpoint>/damaged_lines``.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None
    partitions: int | None = None
    json_lines: bool = False


def _reader(spark: SparkSession, settings: StreamSettings) -> DataStreamReader:
    # The default maxFileAge would silently skip files over a week older than the newest one.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", settings.files_per_batch)
        if settings.files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, settings: StreamSettings
) -> DataFrame:
    """Stream rows from a table or any other Parquet directory as they are committed, oldest file first.

    Rewriting a table redelivers all of its rows, so files that are deleted before they are read
    can safely be ignored.
    """
    return (
        _reader(spark, settings)
        .option("ignoreMissingFiles", "true")
        .schema(schema)
        .parquet(path)
    )


def for_each_batch(
    stream: DataFrame, settings: StreamSettings, handler: Callable[[DataFrame], None]
) -> StreamingQuery:
    """Start the stream. ``handler`` receives each batch's rows or, after an aggregation, the updated groups."""

    def handle_with_cleanup(batch: DataFrame, _: int) -> None:
        with temporary_results(stream.sparkSession):
            handler(batch)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", settings.checkpoint
    )
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(settings.partitions)}
        if settings.partitions
        else {}
    )
    # A stream copies the session config on start, so the original settings can be restored immediately.
    with _STREAM_START_LOCK, session_settings(
        stream.sparkSession, _ROCKSDB_STATE_SETTINGS | shuffle_settings
    ):
        return writer.trigger(**trigger).foreachBatch(handle_with_cleanup).start()


def _read_lines(
    spark: SparkSession, landing: str, kinds: Sequence[str], settings: StreamSettings
) -> DataFrame:
    streams = {
        kind: _reader(spark, settings).text(f"{landing}/{kind}") for kind in kinds
    }
    return union_all(
        select_lines_with_file_name(stream).withColumn("kind", F.lit(kind))
        for kind, stream in streams.items()
    )


def process_new_lines(
    spark: SparkSession,
    landing: str,
    kinds: Sequence[str],
    checkpoint: str,
    handler: Callable[[DataFrame, AppendFn], None],
) -> None:
    """Call ``handler`` with the lines of the files that have landed since the last call, and block until it finishes.

    The handler also receives a function that appends rows with a ``file_name`` to a table exactly once. That
    function only needs to check which files are already in the table after an incomplete run.
    """
    last_started, last_committed = (
        Location(spark, f"{checkpoint}/{log}").highest_number()
        for log in ("offsets", "commits")
    )

    def append(table: Table, df: DataFrame) -> None:
        if last_committed is None or last_committed != last_started:
            df = join_skewed(
                df,
                table.read().select("file_name").distinct(),
                "file_name",
                "left_anti",
            )
        table.append(df)

    settings = StreamSettings(checkpoint)
    lines = _read_lines(spark, landing, kinds, settings)
    for_each_batch(
        lines, settings, lambda batch: handler(batch, append)
    ).awaitTermination()


@dataclass(frozen=True)
class ResponseFeed:
    """A streaming source for responses of the given ``kinds``, read from ``<landing>/<kind>``."""

    spark: SparkSession
    landing: str
    settings: StreamSettings
    kinds: Sequence[str] = schemas.RESPONSE_KINDS

    def read(self, *kinds: str) -> DataFrame:
        """Read responses of the given kinds (all by default) as a single stream with a ``kind`` column."""
        if self.settings.json_lines:
            lines = _read_lines(
                self.spark, self.landing, kinds or self.kinds, self.settings
            )
            return (
                parse_envelopes(lines)
                .filter("NOT damaged")
                .select(*schemas.RESPONSE.names, "kind")
            )
        reader = _reader(self.spark, self.settings).schema(schemas.RESPONSE)
        return union_all(
            reader.parquet(f"{self.landing}/{kind}").withColumn("kind", F.lit(kind))
            for kind in kinds or self.kinds
        )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a stream derived from ``read``. Each batch also quarantines the corrupt lines landed so far."""

        def quarantine(lines: DataFrame, append: AppendFn) -> None:
            table = Table(
                self.spark,
                f"{self.settings.checkpoint}/damaged_lines",
                CORRUPT_LINES_SCHEMA,
            )
            append(table, parse_envelopes(lines).filter("damaged"))

        def handle_and_quarantine(batch: DataFrame) -> None:
            handler(batch)
            process_new_lines(
                self.spark,
                self.landing,
                self.kinds,
                f"{self.settings.checkpoint}/inspected",
                quarantine,
            )

        return for_each_batch(
            stream,
            self.settings,
            handle_and_quarantine if self.settings.json_lines else handler,
        )
