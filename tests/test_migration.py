"""Tests for migration guarantees, using a six-document lake with known tables and reports."""

import csv
import json

import pytest
from channelmill.plans import lake_building, queries
from channelmill.sources.dataset import Dataset
from channelmill.sources.table import Table
from channelmill.sources.warehouse import Warehouse
from tests import samples
from tests.comparing import assert_same_rows, collect_rows
from tests.reads import recorded_scans, filter_scans
from tests.samples import document, lake_video


def video(video_id, name, views, likes, published_at, duration, comment_ids=""):
    fields = {
        "View_Count": str(views),
        "Like_Count": str(likes),
        "Comment_Count": "9",
        "Total_Time": duration,
    }
    return lake_video(
        video_id,
        comment_ids.split(),
        Video_Name=name,
        Published_At=published_at,
        **fields,
    )


def channel(harvest_id, channel_id, name, playlist_id, views, total_videos, *videos):
    fields = {
        "Channel_Name": name,
        "Views": str(views),
        "Total_Videos": str(total_videos),
    }
    return document(harvest_id, channel_id, playlist_id, videos, **fields)


NEW_YEAR = "2023-01-01T00:00:00Z"
YEAR_END = "2023-12-31T23:59:59Z"
INTRO_VIDEO = video("v1", "Intro", 100, 10, "2022-12-31T23:59:59Z", 60, "c1 c2")
EDITED_VIDEO = video("v1", "Edited", 999, 99, "2022-12-31T23:59:59Z", 60, "c5 c1 c2")

LAKE_DOCUMENTS = [
    channel(
        1,
        "UCa",
        "Alpha",
        "UUa",
        1000,
        120,
        INTRO_VIDEO,
        video("v2", "Tour", 300, 0, NEW_YEAR, 3723),
    ),
    channel(
        2,
        "UCb",
        "Beta",
        "UUb",
        3_000_000_000,
        1,
        video("v3", "Intro", 300, 7, "2024-01-01T00:00:00Z", 45, "c3"),
    ),
    channel(
        3,
        "UCa",
        "Renamed",
        "UUa",
        2000,
        121,
        video("v4", "Sequel", 50, 10, YEAR_END, 900, "c4"),
        EDITED_VIDEO,
    ),
    channel(4, "UCc", "Alpha", "UUc", 50, 7, video("v5", "Twin", 5, 1, NEW_YEAR, 117)),
    channel(5, "UCd", "Empty", "UUd", 0, 0),
    channel(
        6,
        "UCb",
        "Beta",
        "UUx",
        5,
        2,
        video("v6", "Orphan", 5000, 500, "2023-06-01T12:00:00Z", 30, "c6 c7"),
    ),
]

EXPECTED_REPORT_COLUMNS = {
    1: ["Video Name", "Channel Name"],
    2: ["Channel Name", "Total Videos"],
    3: ["Video Name", "View count", "Channel Name"],
    4: ["Video ID", "Video Name", "Comment Count"],
    5: ["Video Name", "Like count", "Channel Name"],
    6: ["Video Name", "Like count"],
    7: ["Total Views", "Channel Name"],
    8: ["Channel Name", "Published At"],
    9: ["Channel Name", "Average duration (in mins)"],
    10: ["Channel Name", "Video Name", "Comment Count"],
}

EXPECTED_REPORT_ROWS = {
    1: [
        ("Intro", "Alpha"),
        ("Tour", "Alpha"),
        ("Intro", "Beta"),
        ("Sequel", "Alpha"),
        ("Twin", "Alpha"),
    ],
    2: [("Alpha", 120), ("Alpha", 7), ("Beta", 1), ("Empty", 0)],
    3: [
        ("Tour", 300, "Alpha"),
        ("Intro", 300, "Beta"),
        ("Intro", 100, "Alpha"),
        ("Sequel", 50, "Alpha"),
        ("Twin", 5, "Alpha"),
    ],
    4: [
        ("v1", "Intro", 3),
        ("v3", "Intro", 1),
        ("v4", "Sequel", 1),
        ("v6", "Orphan", 2),
    ],
    5: [
        ("Intro", 10, "Alpha"),
        ("Sequel", 10, "Alpha"),
        ("Intro", 7, "Beta"),
        ("Twin", 1, "Alpha"),
        ("Tour", 0, "Alpha"),
    ],
    6: [
        ("Intro", 10),
        ("Tour", 0),
        ("Intro", 7),
        ("Sequel", 10),
        ("Twin", 1),
        ("Orphan", 500),
    ],
    7: [(1000, "Alpha"), (3_000_000_000, "Beta"), (50, "Alpha"), (0, "Empty")],
    8: [("Alpha", NEW_YEAR), ("Alpha", NEW_YEAR), ("Alpha", YEAR_END)],
    9: [("Alpha", 20.0), ("Beta", 0.75)],
    10: [("Alpha", "Intro", 3), ("Beta", "Intro", 1), ("Alpha", "Sequel", 1)],
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    for actual_df, expected_df in zip(actual.read(), expected.read()):
        assert_same_rows(actual_df, expected_df)


def test_pipeline_counts_comments_once_for_reports_and_listing(spark, tmp_path):
    folder = samples.write_folder(tmp_path, lake_documents=LAKE_DOCUMENTS)
    with recorded_scans(spark) as scans:
        comment_counts = collect_rows(
            queries.harvest_to_reports(spark, folder).select(
                "video_id", "comments_held"
            )
        )
    assert [scan.rows for scan in filter_scans(scans, "/comments]", "video_id:")] == [7]
    assert_same_rows(
        comment_counts, [("v1", 3), ("v2", 0), ("v3", 1), ("v4", 1), ("v5", 0)]
    )


def test_lake_is_scanned_once_for_existing_harvests(spark, tmp_path):
    responses = samples.concat_tables(
        samples.harvest(1, "a", v1=["c1"]), samples.harvest(7, "g", v7=["c8"])
    )
    responses["video_responses"] += [
        samples.make_response(harvest_id, "v9") for harvest_id in (2, 8, None)
    ]
    folder = samples.write_folder(
        tmp_path, lake_documents=LAKE_DOCUMENTS * 2, **responses
    )
    lake = Dataset(spark, folder).lake_table.copy_to(f"{folder}/lake")
    with recorded_scans(spark) as scans:
        appended_df = lake_building.build_lake(
            spark, folder, lake.path, f"{folder}/rejects"
        )
    assert len(filter_scans(scans, "/lake]")) == 1
    assert_same_rows(appended_df.select("harvest_id"), [(7,)])
    assert_same_rows(
        Table(spark, f"{folder}/rejects").read().select("harvest_id"), [(8,), (None,)]
    )
