"""Schemas for the three pipeline stages: landed responses, lake documents and warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DATE, TIME = DateType(), TimestampNTZType()


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Landed responses: one row per delivered API call attempt.

RESPONSE_KINDS = ("channel", "playlist", "video", "comment")

RESPONSE = make_struct(
    harvest_id=LONG,
    request_key=TEXT,
    page_no=INT,
    error=TEXT,
    body=TEXT,
    fetched_at=TIME,
)


def _page_schema(item_schema: StructType) -> StructType:
    return make_struct(nextPageToken=TEXT, items=ArrayType(item_schema))


CHANNEL_BODY = _page_schema(
    make_struct(
        snippet=make_struct(title=TEXT, description=TEXT),
        statistics=make_struct(subscriberCount=TEXT, viewCount=TEXT, videoCount=TEXT),
        contentDetails=make_struct(relatedPlaylists=make_struct(uploads=TEXT)),
    )
)

PLAYLIST_BODY = _page_schema(make_struct(contentDetails=make_struct(videoId=TEXT)))

VIDEO_BODY = _page_schema(
    make_struct(
        snippet=make_struct(
            title=TEXT,
            description=TEXT,
            publishedAt=TEXT,
            thumbnails=make_struct(default=make_struct(url=TEXT)),
        ),
        statistics=make_struct(
            commentCount=TEXT, viewCount=TEXT, likeCount=TEXT, favoriteCount=TEXT
        ),
        contentDetails=make_struct(duration=TEXT, caption=TEXT),
    )
)

COMMENT_BODY = _page_schema(
    make_struct(
        snippet=make_struct(
            topLevelComment=make_struct(
                id=TEXT,
                snippet=make_struct(
                    textDisplay=TEXT, authorDisplayName=TEXT, publishedAt=TEXT
                ),
            )
        )
    )
)

REJECTS = make_struct(harvest_id=LONG, request_key=TEXT, reason=TEXT, fatal=FLAG)


# Lake documents. Each dict maps flat column names to the field names required by the document
# format, in document order. Counters remain strings in the lake, exactly as the API returned them.

CHANNEL_FIELDS = {
    "channel_name": "Channel_Name",
    "channel_id": "Channel_Id",
    "subscribers": "Subscribers_Count",
    "views": "Views",
    "description": "Channel_Description",
    "total_videos": "Total_Videos",
    "playlist_id": "channel_Playlist_Id",
}

VIDEO_FIELDS = {
    "video_id": "Video_Id",
    "video_name": "Video_Name",
    "video_description": "Video_Description",
    "video_statistics": "Video_Statistics",
    "comment_count": "Comment_Count",
    "view_count": "View_Count",
    "like_count": "Like_Count",
    "favorite_count": "Favorite_Count",
    "published_at": "Published_At",
    "duration": "Duration",
    "duration_seconds": "Total_Time",
    "thumbnail": "Thumbnail",
    "caption_status": "Caption_Status",
}

COMMENT_FIELDS = {
    "video_id": "Video_ID",
    "comment_id": "Comment_Id",
    "comment_text": "Comment_Text",
    "comment_author": "Comment_Author",
    "comment_published_date": "Comment_PublishedAt",
}

LAKE_CHANNEL = make_struct(**dict.fromkeys(CHANNEL_FIELDS.values(), TEXT))
LAKE_COMMENT = make_struct(**dict.fromkeys(COMMENT_FIELDS.values(), TEXT))


def _lake_schema(comment_schema: StructType) -> StructType:
    video_fields = dict.fromkeys(VIDEO_FIELDS.values(), TEXT) | {
        "Total_Time": LONG,
        "comments": ArrayType(comment_schema),
    }
    return make_struct(
        harvest_id=LONG,
        channel=LAKE_CHANNEL,
        videos=ArrayType(make_struct(**video_fields)),
        harvested_at=TIME,
    )


LAKE = _lake_schema(LAKE_COMMENT)

# Read schema for jobs that only count comments. Spark does not prune fields nested two arrays deep.
LAKE_PRUNED = _lake_schema(make_struct(Comment_Id=TEXT))


# Warehouse tables.


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. The first column is the primary key.

    ``counters`` lists the columns that are ingested as strings and stored as integers.
    """

    name: str
    schema: StructType
    counters: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


CHANNELS = TableSpec(
    "channels",
    make_struct(
        channel_id=TEXT,
        channel_name=TEXT,
        subscribers=LONG,
        views=LONG,
        description=TEXT,
        total_videos=LONG,
        playlist_id=TEXT,
    ),
    counters=("subscribers", "views", "total_videos"),
)

PLAYLISTS = TableSpec("playlists", make_struct(playlist_id=TEXT, channel_id=TEXT))

VIDEOS = TableSpec(
    "videos",
    make_struct(
        video_id=TEXT,
        playlist_id=TEXT,
        video_name=TEXT,
        video_description=TEXT,
        video_statistics=TEXT,
        comment_count=LONG,
        view_count=LONG,
        like_count=LONG,
        favorite_count=LONG,
        published_at=TEXT,
        duration=TEXT,
        duration_seconds=LONG,
        thumbnail=TEXT,
        caption_status=TEXT,
    ),
    counters=("comment_count", "view_count", "like_count", "favorite_count"),
)

COMMENTS = TableSpec(
    "comments",
    make_struct(
        comment_id=TEXT,
        video_id=TEXT,
        comment_text=TEXT,
        comment_author=TEXT,
        comment_published_date=TEXT,
    ),
)

# Commit order for a load: parent tables first.
WAREHOUSE_TABLES = (CHANNELS, PLAYLISTS, VIDEOS, COMMENTS)
# Tables loaded from lake documents. Playlists are derived from the channels table.
SNAPSHOT_TABLES = (CHANNELS, VIDEOS, COMMENTS)

QUARANTINE = make_struct(
    table_name=TEXT,
    harvest_id=LONG,
    video_pos=INT,
    comment_pos=INT,
    row_key=TEXT,
    reason=TEXT,
    snapshot=TEXT,
)

MIGRATED_HARVESTS = make_struct(harvest_id=LONG)

AUTHORS = make_struct(comment_author=TEXT)

ERASED_COMMENTS = make_struct(comment_id=TEXT)

COMMENT_LABELS = make_struct(comment_id=TEXT, is_spam=FLAG)

LEADERBOARD = make_struct(
    comment_month=DATE, place=INT, video_id=TEXT, video_name=TEXT, comment_count=LONG
)


# Document store imports: raw export lines, the object id to harvest id mapping, and invalid lines.

DOCUMENT_EXPORT = make_struct(line_id=LONG, line=TEXT)

IMPORTED_OBJECTS = make_struct(object_id=TEXT, harvest_id=LONG)

INVALID_LINES = make_struct(line=TEXT, reason=TEXT)
