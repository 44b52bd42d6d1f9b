"""Build a harvest's snapshots directly, without creating the nested lake document."""

from pyspark.sql import DataFrame

from channelmill import schemas
from channelmill.harvest.linking import get_accepted_videos
from channelmill.harvest.paging import listed_comments
from channelmill.lake.snapshots import Snapshots
from channelmill.operators.joins import join_skewed


def build_harvest_snapshots(
    accepted_df: DataFrame, comment_pages_df: DataFrame
) -> Snapshots:
    """Build flat, load-ready channel, video and comment snapshots from the output of ``get_accepted_harvests``.

    Row size is bounded by one API page, so a video can have any number of comments.
    """
    join_keys = ["harvest_id", "video_id"]
    videos_df = get_accepted_videos(accepted_df)
    comments_df = join_skewed(
        listed_comments(comment_pages_df),
        videos_df.select(*join_keys, "video_pos"),
        join_keys,
    )
    return Snapshots(
        channels=accepted_df.select(
            "harvest_id", *schemas.CHANNELS.columns
        ).dropDuplicates(["harvest_id"]),
        videos=videos_df.select("harvest_id", "video_pos", *schemas.VIDEOS.columns),
        comments=comments_df.select(
            "harvest_id", "video_pos", "comment_pos", *schemas.COMMENTS.columns
        ),
    )
