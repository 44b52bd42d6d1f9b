"""Streaming jobs that maintain running aggregates in Spark's state store and write only the changed partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmill import schemas
from channelmill.functions.numbers import counter
from channelmill.functions.times import HOUR, MINUTE, floor_time, to_micros, month_of
from channelmill.harvest.answers import (
    CALL_KEY_COLUMNS,
    filter_first_pages,
    parse_valid_responses,
)
from channelmill.harvest.records import (
    is_available,
    extract_video_ids,
    extract_video_counters,
)
from channelmill.operators.keyed import last_per_key
from channelmill.operators.ranking import top_per_group
from channelmill.sources.dataset import Dataset
from channelmill.sources.scratch import Scratch, materialize
from channelmill.sources.table import Partitioning, Table
from channelmill.streaming.files import (
    ResponseFeed,
    StreamSettings,
    read_table_stream,
    for_each_batch,
)
from channelmill.warehouse.relations import parse_comment_timestamps


def _start_upsert_stream(
    aggregates: DataFrame, partitioning: Partitioning, output: str, feed: ResponseFeed
) -> StreamingQuery:
    """Upsert updated aggregates into a table. They are totals, not increments, so replays are idempotent."""
    Table(feed.spark, output, aggregates.schema).create(partitioning)
    return feed.for_each_batch(
        aggregates,
        lambda updates: Table(feed.spark, output).upsert(materialize(updates)),
    )


def latest_video_stats(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: StreamSettings,
    buckets: int = 8,
) -> StreamingQuery:
    """Maintain each video's latest counters and availability. An older response that arrives late has no effect.

    The first run hash-partitions the table into ``buckets`` by video id. Each batch rewrites only the affected buckets.
    """
    counters = extract_video_counters()
    feed = ResponseFeed(spark, landing, settings, ["video"])
    # Structs compare field by field, so the maximum belongs to the latest response.
    stats = F.struct(
        "fetched_at",
        "harvest_id",
        "page_no",
        is_available().alias("available"),
        *(
            F.when(is_available(), counter(counters[name])).alias(name)
            for name in ("view_count", "like_count", "comment_count")
        ),
    )
    latest_stats = (
        parse_valid_responses(feed.read(), schemas.VIDEO_BODY)
        .groupBy(F.col("request_key").alias("video_id"))
        .agg(F.max(stats).alias("reading"))
        .select("video_id", "reading.*")
        .select(
            "video_id",
            "harvest_id",
            "fetched_at",
            "available",
            "view_count",
            "like_count",
            "comment_count",
        )
    )
    return _start_upsert_stream(
        latest_stats,
        Partitioning("bucket", f"pmod(hash(video_id), {buckets})", ["video_id"]),
        output,
        feed,
    )


def call_health(
    spark: SparkSession, landing: str, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain hourly attempt and failure counts for each kind of API call. Duplicate rows are counted once."""
    feed = ResponseFeed(spark, landing, settings)
    hourly_metrics = (
        feed.read()
        .select("kind", *CALL_KEY_COLUMNS, "fetched_at", "error")
        .dropDuplicates(["kind", *CALL_KEY_COLUMNS, "fetched_at"])
        .groupBy("kind", floor_time(F.col("fetched_at"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("attempts"),
            F.count("error").alias("failures"),
            F.count_if(F.col("error").contains("quotaExceeded")).alias(
                "quota_failures"
            ),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    )
    return _start_upsert_stream(
        hourly_metrics,
        Partitioning("day", "date(hour_start)", ["kind", "hour_start"]),
        output,
        feed,
    )


def link_video_responses(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: StreamSettings,
    wait_minutes: int = 10,
) -> StreamingQuery:
    """Match each listed video to the first detail response within the next ``wait_minutes``, or to null.

    A stream-stream outer join needs a watermark, drops late rows and delays unmatched ones. Instead,
    both sides are unioned and aggregated by video and tumbling window of ``wait_minutes``. Each
    response is also assigned to the previous window, whose listings it may still match.
    """
    wait_micros = wait_minutes * MINUTE
    window_start = to_micros(floor_time(F.col("fetched_at"), wait_micros))
    feed = ResponseFeed(spark, landing, settings, ["playlist", "video"])
    playlists, videos = (filter_first_pages(feed.read(kind)) for kind in feed.kinds)
    listings = parse_valid_responses(playlists, schemas.PLAYLIST_BODY).select(
        "harvest_id",
        F.explode(F.array_compact(extract_video_ids())).alias("video_id"),
        window_start.alias("span"),
        F.col("fetched_at").alias("listed_at"),
    )
    details = parse_valid_responses(videos, schemas.VIDEO_BODY).select(
        "harvest_id",
        F.col("request_key").alias("video_id"),
        F.explode(F.array(window_start, window_start - wait_micros)).alias("span"),
        F.col("fetched_at").alias("answered_at"),
    )
    matching_response_times = F.filter(
        "answers",
        lambda answered_at: (
            to_micros(answered_at) - to_micros(F.col("listed_at"))
        ).between(0, wait_micros),
    )
    links = (
        listings.unionByName(details, allowMissingColumns=True)
        .groupBy("harvest_id", "video_id", "span")
        .agg(
            F.collect_set("listed_at").alias("listings"),
            F.collect_set("answered_at").alias("answers"),
        )
        .withColumn("listed_at", F.explode("listings"))
        .select(
            "harvest_id",
            "video_id",
            "listed_at",
            F.array_min(matching_response_times).alias("answered_at"),
        )
    )
    day_partitioning = Partitioning(
        "day", "date(listed_at)", ["harvest_id", "video_id", "listed_at"]
    )
    return _start_upsert_stream(links, day_partitioning, output, feed)


def top_commented(
    spark: SparkSession,
    comments: str,
    warehouse: str,
    output: str,
    settings: StreamSettings,
    count: int = 10,
) -> StreamingQuery:
    """Maintain a leaderboard of each month's most commented warehouse videos as comment files arrive.

    Counts only increase, so a video can enter the leaderboard only in a batch that changes its count. It is
    therefore enough to rank the previous leaderboard together with the updated counts. ``comments`` may be
    the warehouse's own table: comments are deduplicated by id, even when a table rewrite redelivers them.
    """
    parsed_comments = parse_comment_timestamps(
        read_table_stream(spark, comments, schemas.COMMENTS.schema, settings)
    )
    parsed_comments = parsed_comments.select("comment_id", "video_id", "written")
    counts = (
        parsed_comments.filter("comment_id IS NOT NULL")
        .dropDuplicates(["comment_id"])
        .union(parsed_comments.filter("comment_id IS NULL"))
        .groupBy(month_of(F.col("written")).alias("comment_month"), "video_id")
        .agg(F.count("*").alias("comment_count"))
    )
    Table(spark, output, schemas.LEADERBOARD).create()

    def refresh_leaderboard(updates: DataFrame) -> None:
        leaderboard = Table(spark, output, schemas.LEADERBOARD)
        with Scratch(spark) as scratch:
            video_names = Dataset(spark, warehouse).videos.select(
                "video_id", "video_name"
            )
            candidates = (
                scratch.materialize(updates)
                .join(video_names, "video_id")
                .unionByName(leaderboard.read().drop("place"))
            )
            latest_counts = last_per_key(
                candidates, ["comment_month", "video_id"], ["comment_count"]
            )
            top_videos = top_per_group(
                latest_counts,
                ["comment_month"],
                [F.desc("comment_count"), "video_id"],
                count,
            )
            leaderboard.replace(top_videos.select(*schemas.LEADERBOARD.names))

    return for_each_batch(counts, settings, refresh_leaderboard)
