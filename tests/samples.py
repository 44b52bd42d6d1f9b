"""Builders for small test inputs. All IDs, names and texts are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelmill import schemas

START = datetime(2024, 7, 1)
PUBLISHED = "2023-05-01T10:00:00Z"

FOLDER_SCHEMAS = {
    **{f"{kind}_responses": schemas.RESPONSE for kind in schemas.RESPONSE_KINDS},
    **{f"stored_{spec.name}": spec.schema for spec in schemas.WAREHOUSE_TABLES},
    "lake_documents": schemas.LAKE,
    "comment_labels": schemas.COMMENT_LABELS,
}


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def write_file(path: Path, schema: StructType, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the tables to a data folder and return its path. Unspecified tables are written empty."""
    for name, schema in FOLDER_SCHEMAS.items():
        write_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def page(*items, more: bool = False) -> str:
    return json.dumps(
        {"items": items, "nextPageToken": "next"} if more else {"items": items}
    )


def make_response(
    harvest_id, request_key, body=None, page_no=0, error=None, second=0.0
) -> dict:
    values = (
        harvest_id,
        request_key,
        page_no,
        error,
        body,
        START + timedelta(seconds=second),
    )
    return dict(zip(schemas.RESPONSE.names, values))


def make_channel_item(playlist_id, title="A channel") -> dict:
    return {
        "snippet": {"title": title, "description": ""},
        "statistics": {"subscriberCount": "5", "viewCount": 70, "videoCount": "2"},
        "contentDetails": {"relatedPlaylists": {"uploads": playlist_id}},
    }


def playlist_item(video_id) -> dict:
    return {"contentDetails": {"videoId": video_id}}


def make_video_item(
    title="A video", duration="PT1M", published=PUBLISHED, **statistics
) -> dict:
    thumbnails = {"default": {"url": "https://example.com/small.jpg"}}
    return {
        "snippet": {
            "title": title,
            "description": "",
            "publishedAt": published,
            "thumbnails": thumbnails,
        },
        "statistics": statistics,
        "contentDetails": {"duration": duration},
    }


def comment_item(
    comment_id, text="A comment", author="@ann", published=PUBLISHED
) -> dict:
    snippet = {
        "textDisplay": text,
        "authorDisplayName": author,
        "publishedAt": published,
    }
    return {"snippet": {"topLevelComment": {"id": comment_id, "snippet": snippet}}}


def harvest(
    harvest_id: int, id_suffix: str, **comment_ids: list[str]
) -> dict[str, list[dict]]:
    """Build responses for a successful harvest of channel ``UC<id_suffix>``, given comment IDs per video."""
    return {
        "channel_responses": [
            make_response(
                harvest_id, f"UC{id_suffix}", page(make_channel_item(f"UU{id_suffix}"))
            )
        ],
        "playlist_responses": [
            make_response(
                harvest_id, f"UU{id_suffix}", page(*map(playlist_item, comment_ids))
            )
        ],
        "video_responses": [
            make_response(harvest_id, video_id, page(make_video_item(video_id)))
            for video_id in comment_ids
        ],
        "comment_responses": [
            make_response(harvest_id, video_id, page(*map(comment_item, ids)))
            for video_id, ids in comment_ids.items()
        ],
    }


def concat_tables(*datasets: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Concatenate the rows of multiple datasets by table name."""
    table_names = {name for tables in datasets for name in tables}
    return {
        name: [row for tables in datasets for row in tables.get(name, [])]
        for name in table_names
    }


def lake_comment(comment_id, video_id, text="A comment") -> dict:
    return {"Comment_Id": comment_id, "Video_ID": video_id, "Comment_Text": text}


def lake_video(video_id, comment_ids=(), **fields) -> dict:
    return {
        "Video_Id": video_id,
        "comments": [lake_comment(comment_id, video_id) for comment_id in comment_ids],
        **fields,
    }


def document(harvest_id, channel_id, playlist_id, videos=(), **fields) -> dict:
    return {
        "harvest_id": harvest_id,
        "channel": {
            "Channel_Id": channel_id,
            "channel_Playlist_Id": playlist_id,
            **fields,
        },
        "videos": videos,
        "harvested_at": START + timedelta(days=harvest_id),
    }
