"""Change tracking across harvests, which the insert-only warehouse does not capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.numbers import counter
from channelmill.functions.times import days_between, parse_publish_time
from channelmill.lake.snapshots import (
    LAKE_ORDER,
    channel_field,
    extract_channel_snapshots,
    extract_comment_snapshots,
    project_video_fields,
    extract_video_snapshots,
)
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import first_per_key
from channelmill.operators.ordered import SlicedGroups, as_of_join
from channelmill.operators.ranking import top_overall, top_per_group
from channelmill.sources.scratch import materialize


def _group_harvests_by_channel(lake: DataFrame, state: Column) -> SlicedGroups:
    """Group deduplicated documents by channel in harvest order, projecting each to a non-null ``state``."""
    documents = lake.select(
        channel_field("channel_id"), "harvest_id", "harvested_at", state.alias("state")
    )
    deduplicated = documents.dropna(subset=["channel_id"]).dropDuplicates(
        ["harvest_id"]
    )
    return SlicedGroups.by_range(deduplicated, ["channel_id"], ["harvest_id"])


def build_channel_versions(lake: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each channel's name, description and playlist."""
    harvests = _group_harvests_by_channel(
        lake,
        F.struct(*map(channel_field, ("channel_name", "description", "playlist_id"))),
    )
    numbered = harvests.look_back(
        totals={"position": F.lit(1)}, latest={"previous": F.col("state")}
    )
    starts = numbered.filter(~F.col("state").eqNullSafe(F.col("previous"))).drop(
        "harvest_id", "previous"
    )
    # Each version ends where the next starts. A sentinel row after the last harvest closes the final version.
    ends = harvests.rows.groupBy("channel_id").agg(F.count("*").alias("position"))
    boundaries = SlicedGroups.by_range(
        starts.unionByName(ends, True), ["channel_id"], ["position"]
    )
    versions = boundaries.look_back(
        totals={"version_no": F.lit(1)},
        latest={"start": F.struct("state", "harvested_at", "position")},
    )
    return versions.filter(F.col("version_no") > 0).select(
        "channel_id",
        F.col("version_no").cast("int"),
        "start.state.*",
        F.col("start.harvested_at").alias("valid_from"),
        F.col("harvested_at").alias("valid_to"),
        (F.col("position") - F.col("start.position")).alias("harvests"),
    )


def compute_channel_growth(lake: DataFrame) -> DataFrame:
    """Compute each channel's change in subscribers, views and videos since its previous harvest."""
    gains = {
        "subscribers": "subscribers_gained",
        "views": "views_gained",
        "total_videos": "videos_gained",
    }
    counters = (counter(channel_field(name)).alias(name) for name in gains)
    harvests = _group_harvests_by_channel(
        lake, F.struct("harvest_id", "harvested_at", *counters)
    )
    with_previous = harvests.look_back(latest={"previous": F.col("state")}).dropna(
        subset=["previous"]
    )
    growth = with_previous.select(
        "harvest_id",
        "channel_id",
        F.col("previous.harvest_id").alias("previous_harvest_id"),
        days_between(F.col("previous.harvested_at"), F.col("harvested_at")).alias(
            "days_between"
        ),
        *(
            (F.col(f"state.{name}") - F.col(f"previous.{name}")).alias(gain)
            for name, gain in gains.items()
        ),
    )
    days = F.col("days_between")
    return growth.withColumn(
        "views_per_day", F.when(days > 0, F.col("views_gained") / days)
    )


def detect_video_changes(lake: DataFrame) -> DataFrame:
    """Detect videos that were added, dropped or retitled since the channel's previous harvest."""
    harvests = _group_harvests_by_channel(
        lake, F.struct(project_video_fields(["video_id", "video_name"]).alias("videos"))
    )
    with_previous = harvests.look_back(latest={"previous": F.col("state")}).dropna(
        subset=["previous"]
    )
    keys = ["harvest_id", "channel_id"]
    listings = (
        with_previous.select(
            *keys,
            F.posexplode(F.array("previous.videos", "state.videos")).alias(
                "age", "videos"
            ),
        )
        .select(*keys, "age", F.posexplode("videos").alias("video_pos", "video"))
        .select(*keys, "age", "video_pos", "video.*")
        .dropna(subset=["video_id"])
    )
    first_listings = listings.groupBy("harvest_id", "video_id", "channel_id").agg(
        *(
            F.min(
                F.when(F.col("age") == index, F.struct("video_pos", "video_name"))
            ).alias(side)
            for index, side in enumerate(("older", "newer"))
        )
    )
    old_name = F.col("older.video_name")
    new_name = F.col("newer.video_name")
    change_kind = (
        F.when(F.col("older").isNull(), "added")
        .when(F.col("newer").isNull(), "dropped")
        .when(~old_name.eqNullSafe(new_name), "retitled")
    )
    changes = first_listings.withColumns(
        {"change_kind": change_kind, "old_name": old_name, "new_name": new_name}
    )
    return changes.dropna(subset=["change_kind"]).drop("older", "newer")


def get_view_counts(lake: DataFrame, *columns: str) -> DataFrame:
    """Return video snapshots with a non-null ID and a valid ``view_count``, including any extra ``columns``."""
    snapshots = extract_video_snapshots(
        lake, ["video_id", "view_count", *columns]
    ).drop("channel_id", "playlist_id")
    return snapshots.withColumn("view_count", counter(F.col("view_count"))).dropna(
        subset=["video_id", "view_count"]
    )


def get_trending_videos(lake: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` videos by views gained per day between their last two harvests."""
    per_harvest = first_per_key(
        get_view_counts(lake, "video_name"), ["video_id", "harvest_id"], ["video_pos"]
    )
    snapshot = F.struct("harvested_at", "view_count", "video_name")
    snapshot_pairs = (
        top_per_group(per_harvest, ["video_id"], [F.desc("harvest_id")], 2)
        .groupBy("video_id")
        .agg(
            F.min_by(snapshot, "harvest_id").alias("older"),
            F.max_by(snapshot, "harvest_id").alias("newer"),
        )
        .filter(F.col("newer.harvested_at") > F.col("older.harvested_at"))
    )
    views_gained = F.col("newer.view_count") - F.col("older.view_count")
    days = days_between(F.col("older.harvested_at"), F.col("newer.harvested_at"))
    view_rates = snapshot_pairs.select(
        "video_id",
        "newer.video_name",
        views_gained.alias("views_gained"),
        (views_gained / days).alias("views_per_day"),
    )
    return top_overall(view_rates, [F.desc("views_per_day"), "video_id"], top_n).select(
        "place", *view_rates.columns
    )


def detect_comment_edits(lake: DataFrame, comments: DataFrame) -> DataFrame:
    """Detect edits to each comment's text, from its warehouse row through its snapshots in lake order.

    Most comments are never edited, so text hashes are aggregated first to shuffle only the text of edited comments.
    """
    # Warehouse rows have null lake order columns, so they sort first.
    snapshots = (
        extract_comment_snapshots(lake)
        .select("comment_id", "comment_text", *LAKE_ORDER)
        .unionByName(
            comments.select("comment_id", "comment_text"), allowMissingColumns=True
        )
        .filter("comment_id IS NOT NULL AND comment_text IS NOT NULL")
    )
    is_edited = (
        F.min(F.xxhash64("comment_text")) != F.max(F.xxhash64("comment_text"))
    ).alias("edited")
    edited_ids = materialize(
        snapshots.groupBy("comment_id")
        .agg(is_edited)
        .filter("edited")
        .select("comment_id")
    )
    edited_snapshots = join_skewed(
        snapshots, edited_ids, "comment_id", "left_semi"
    ).distinct()

    histories = SlicedGroups.by_range(edited_snapshots, ["comment_id"], LAKE_ORDER)
    edits = histories.look_back(latest={"old_text": F.col("comment_text")}).filter(
        "old_text != comment_text"
    )
    numbered = SlicedGroups.by_range(edits, ["comment_id"], LAKE_ORDER).look_back(
        totals={"before": F.lit(1)}
    )
    return numbered.select(
        "comment_id",
        (F.col("before") + 1).cast("int").alias("edit_no"),
        "harvest_id",
        "old_text",
        F.col("comment_text").alias("new_text"),
    )


def get_subscribers_at_upload(lake: DataFrame) -> DataFrame:
    """Return each video with its channel's last known subscriber count as of the publish time."""
    snapshots = extract_video_snapshots(lake, ["video_id", "published_at"]).drop(
        "harvested_at", "playlist_id"
    )
    uploads = first_per_key(
        snapshots.dropna(subset=["video_id"]), ["video_id"], ["harvest_id", "video_pos"]
    )
    subscriber_counts = extract_channel_snapshots(lake).select(
        "channel_id",
        F.col("harvested_at").alias("published_at"),
        F.col("harvest_id").alias("as_of_harvest_id"),
        counter(F.col("subscribers")).alias("subscribers"),
    )
    return as_of_join(
        uploads.select(
            "video_id",
            "channel_id",
            parse_publish_time("published_at").alias("published_at"),
        ),
        subscriber_counts.dropna().distinct(),
        group="channel_id",
        time="published_at",
        event_key="video_id",
        state_key="as_of_harvest_id",
    )
