"""Streaming jobs that keep the lake and the warehouse up to date. All of their state is stored in tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmill import schemas
from channelmill.harvest.answers import parse_valid_responses
from channelmill.harvest.documents import nest_documents
from channelmill.harvest.linking import get_accepted_harvests, link_responses
from channelmill.harvest.records import comment_record
from channelmill.lake.snapshots import unnest
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import first_per_key, exclude_existing_keys
from channelmill.plans.lake_building import parse_and_materialize
from channelmill.plans.migration import load_snapshots
from channelmill.session import run_concurrently
from channelmill.sources.dataset import Dataset, Responses
from channelmill.sources.scratch import Scratch, materialize
from channelmill.sources.table import Partitioning, Table
from channelmill.sources.warehouse import Warehouse
from channelmill.streaming.files import (
    ResponseFeed,
    StreamSettings,
    read_table_stream,
    for_each_batch,
)

_DAY_PARTITIONING = Partitioning(
    "harvest_day", "date(harvested_at)", key=["harvest_id"]
)
# The leading eight bits of an id give reasonably sized ranges, however densely the fetcher assigns harvest ids.
_RANGE_SHIFT_BITS = "greatest(length(bin(harvest_id)) - 8, 0)"
_HARVEST_RANGE = (
    f"shiftleft(shiftright(harvest_id, {_RANGE_SHIFT_BITS}), {_RANGE_SHIFT_BITS})"
)
_KIND_RANGE_PARTITIONING = Partitioning(
    "kind_range", f"concat(kind, '_', {_HARVEST_RANGE})"
)


def _get_harvest_ids_and_ranges(
    df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, list[int]]:
    """Materialize the distinct harvest ids in ``df`` and return them with the id ranges they fall into."""
    harvest_ids = df.select("harvest_id").distinct()
    materialized_ids, metrics = scratch.measure(
        harvest_ids, ranges=F.collect_set(F.expr(_HARVEST_RANGE))
    )
    return materialized_ids, list(metrics["ranges"])


def _read_harvest_responses(
    harvest_ids: DataFrame, ranges: list[int], received: DataFrame
) -> Responses:
    """Read all received responses for the given harvests, pruning partitions by kind and id range."""

    def read_kind(kind: str) -> DataFrame:
        pruned = received.filter(
            F.col(_KIND_RANGE_PARTITIONING.name).isin(
                [f"{kind}_{start}" for start in ranges]
            )
        )
        return join_skewed(pruned, harvest_ids, "harvest_id", "left_semi")

    return Responses(*map(read_kind, schemas.RESPONSE_KINDS))


def build_lake(
    spark: SparkSession, landing: str, lake: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain one current document per accepted harvest in ``lake``, even if responses arrive out of order.

    A late row can complete a harvest, change its document or invalidate it. Responses are therefore stored
    in a table in the checkpoint directory, and each batch re-evaluates the affected harvests from all
    their rows. Comments do not affect acceptance, so they are parsed only for accepted harvests.
    The lake is partitioned by day, and only the partitions of the affected harvests are rewritten.
    """
    feed = ResponseFeed(spark, landing, settings)
    stream = feed.read()
    received = Table(spark, f"{settings.checkpoint}/received", stream.schema)
    received.create(_KIND_RANGE_PARTITIONING)
    documents = Table(spark, lake, schemas.LAKE)
    if not documents.takes_upserts:
        documents.create(_DAY_PARTITIONING)

    def rebuild_affected_documents(batch: DataFrame) -> None:
        with Scratch(spark) as scratch:
            affected_ids, ranges = _get_harvest_ids_and_ranges(
                received.append(batch), scratch
            )
            all_responses = received.read_partitions()
            responses = _read_harvest_responses(affected_ids, ranges, all_responses)

            def link_accepted(responses: Responses) -> DataFrame:
                return get_accepted_harvests(link_responses(responses, affected_ids))

            def read_comment_responses(accepted: DataFrame) -> DataFrame:
                return _read_harvest_responses(
                    *_get_harvest_ids_and_ranges(accepted, scratch), all_responses
                ).comment

            # A document's date comes from one of its channel responses, so these cover its old and new partitions.
            harvest_dates = responses.channel.selectExpr(
                "harvest_id", "fetched_at AS harvested_at"
            )
            (accepted, pages), outdated = run_concurrently(
                spark,
                lambda: parse_and_materialize(
                    responses, scratch, link_accepted, read_comment_responses
                ),
                lambda: scratch.materialize(harvest_dates),
            )
            Table(spark, lake).upsert(
                nest_documents(accepted, pages), outdated, covers_rows=True
            )

    return feed.for_each_batch(stream, rebuild_affected_documents)


def migrate_lake(
    spark: SparkSession, documents: str, warehouse: str, settings: StreamSettings
) -> StreamingQuery:
    """Load lake documents into the warehouse as they arrive in ``documents``, a lake or any Parquet directory."""
    target = Warehouse(spark, warehouse)
    target.create()

    def load_batch(batch: DataFrame) -> None:
        # A batch is re-read in full on every use. Materializing it to Parquet enables column pruning for each table.
        load_snapshots(unnest(materialize(batch)), target)

    return for_each_batch(
        read_table_stream(spark, documents, schemas.LAKE, settings),
        settings,
        load_batch,
    )


def new_comments(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    output: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append each comment missing from the warehouse to the ``output`` table exactly once, as its page arrives."""
    spec = schemas.COMMENTS
    feed = ResponseFeed(spark, landing, settings, ["comment"])
    pages = parse_valid_responses(feed.read(), schemas.COMMENT_BODY)
    comments = pages.select(
        F.col("request_key").alias("video_id"),
        "fetched_at",
        F.inline(F.array_compact(F.transform("items", comment_record))),
    )
    Table(spark, output, spec.schema).create()

    def append_new_comments(batch: DataFrame) -> None:
        output_table = Table(spark, output, spec.schema)
        existing = Dataset(spark, warehouse).comments.unionByName(output_table.read())
        with Scratch(spark) as scratch:
            earliest = scratch.materialize(
                first_per_key(batch, [spec.key], ["fetched_at", "video_id"])
            )
            output_table.append(
                exclude_existing_keys(
                    earliest.select(*spec.columns), existing, spec.key
                )
            )

    return feed.for_each_batch(comments, append_new_comments)
