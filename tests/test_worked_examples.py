"""Compare the lake and warehouse queries with hand-computed results on a small dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import log

import pytest

from channelmill import schemas
from channelmill.analytics import queries as analytics
from channelmill.harvest import queries as harvest
from channelmill.lake import queries as lake
from channelmill.plans import queries as plans
from channelmill.warehouse import queries as warehouse
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import (
    make_response,
    make_channel_item,
    document,
    lake_comment,
    page,
    playlist_item,
    make_video_item,
)


def listed(video_id, name, views, published=None, **comment_texts):
    comments = [
        lake_comment(comment_id, video_id, text)
        for comment_id, text in comment_texts.items()
    ]
    return samples.lake_video(
        video_id,
        Video_Name=name,
        View_Count=views,
        Published_At=published,
        comments=comments,
    )


def make_harvest_document(harvest_id, channel_id, name, subscribers, views, *videos):
    counters = {
        "Subscribers_Count": subscribers,
        "Views": views,
        "Total_Videos": str(len(videos)),
    }
    return document(harvest_id, channel_id, "P", videos, Channel_Name=name, **counters)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


# Harvest n runs n days after 1 July 2024.
JULY_2, JULY_4, JULY_5, JULY_6 = (datetime(2024, 7, day) for day in (2, 4, 5, 6))
FIRST_HARVEST = make_harvest_document(
    1,
    "A",
    "Old",
    "10",
    "100",
    listed("v1", "One", "5", c1="hello"),
    listed("v2", "Two", "many"),
)
NEW_VIDEO = listed("v7", "Seven", "1", "2024-07-04T12:00:00Z")
LAKE_DOCUMENTS = [
    FIRST_HARVEST,
    FIRST_HARVEST,
    make_harvest_document(
        3, "A", "Old", "hidden", "160", listed("v1", "Uno", "25", c1="Hello"), NEW_VIDEO
    ),
    make_harvest_document(
        4, "A", "New", "12", "3000000000", listed("v7", "Seven", "4")
    ),
    make_harvest_document(5, "N", "Newcomer", "1", None, listed(None, "Nameless", "1")),
]

DUPLICATE_COMMENT_TEXT = "Visit my made-up page for more videos"
INPUT_TABLES = {
    "lake_documents": LAKE_DOCUMENTS,
    "stored_channels": rows(
        "channel_id channel_name subscribers total_videos playlist_id",
        ("A", "Alpha", 10, 6, "PA"),
        ("B", "Beta", None, 0, "PB"),
        ("C", "Gamma", 1, None, None),
    ),
    "stored_playlists": rows(
        "playlist_id channel_id", ("PA", "A"), ("PB", "A"), ("PX", "X")
    ),
    "stored_videos": rows(
        "video_id playlist_id video_name video_description "
        "comment_count view_count like_count published_at duration_seconds",
        (
            "v1",
            "PA",
            "Bread bread news",
            "#Bake #bake",
            5,
            60,
            6,
            "2022-12-31T00:00:00Z",
            239,
        ),
        ("v2", "PA", "Oven", "x#no #bake", 1, 20, None, "2023-01-01T00:00:00Z", 100),
        ("v3", "PA", None, "#bake", None, 20, 4, "2023-01-04T00:00:00Z", 1200),
        ("v4", "PB", "News", "#bake", None, None, 1, "2023-02-30T00:00:00Z", None),
        ("v5", "PZ", "Stray", None, None, 7, 0, None, 1201),
    ),
    "stored_comments": rows(
        " ".join(schemas.COMMENTS.columns),
        ("c1", "v1", "hi", "ann", "2022-12-31T00:01:00Z"),
        ("c2", "v1", DUPLICATE_COMMENT_TEXT, "bob", "2022-12-31T00:31:00Z"),
        ("c3", "v1", "late", "ann", "2023-01-07T00:00:00Z"),
        (
            "c4",
            "v2",
            f" {DUPLICATE_COMMENT_TEXT.upper()}\n",
            "bob",
            "2022-12-31T23:00:00Z",
        ),
        ("c5", "gone", DUPLICATE_COMMENT_TEXT, "", "never"),
    ),
    "channel_responses": [
        make_response(1, "A", page(make_channel_item("PA"))),
        make_response(2, "B", error="403"),
    ],
    "playlist_responses": [
        make_response(1, "PA", page(playlist_item("v1"), playlist_item("v2")))
    ],
    "video_responses": [make_response(1, "v1", page(make_video_item()))],
    "comment_responses": [
        make_response(1, "v1", page(more=True)),
        *[make_response(1, "v1", page_no=1, error="500")] * 2,
        make_response(1, "v1", page_no=1, error="timeout", second=9),
    ],
}

DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)
NEW_YEARS_EVE = datetime(2022, 12, 31)
EXPECTED_ROWS = {
    lake.validate_lake_values: [
        (1, 1, None, "View_Count", "not_a_number"),
        (3, None, None, "Subscribers_Count", "not_a_number"),
        (4, None, None, "Views", "over_int"),
        (5, 0, None, "Video_Id", "missing_id"),
    ],
    lake.video_snapshots: [
        (1, 0, JULY_2, "A", "P", "v1", "One", 5, None, None, 1),
        (1, 1, JULY_2, "A", "P", "v2", "Two", None, None, None, 0),
        (3, 0, JULY_4, "A", "P", "v1", "Uno", 25, None, None, 1),
        (3, 1, JULY_4, "A", "P", "v7", "Seven", 1, None, None, 0),
        (4, 0, JULY_5, "A", "P", "v7", "Seven", 4, None, None, 0),
        (5, 0, JULY_6, "N", "P", None, "Nameless", 1, None, None, 0),
    ],
    lake.channel_history: [
        ("A", 1, "Old", None, "P", JULY_2, JULY_5, 2),
        ("A", 2, "New", None, "P", JULY_5, None, 1),
        ("N", 1, "Newcomer", None, "P", JULY_6, None, 1),
    ],
    lake.channel_growth: [
        (3, "A", 1, 2.0, None, 60, 0, 30.0),
        (4, "A", 3, 1.0, None, 2999999840, -1, 2999999840.0),
    ],
    lake.trending_videos: [(1, "v1", "Uno", 20, 10.0), (2, "v7", "Seven", 3, 3.0)],
    lake.video_changes: [
        (3, "v1", "A", "retitled", "One", "Uno"),
        (3, "v2", "A", "dropped", "Two", None),
        (3, "v7", "A", "added", None, "Seven"),
        (4, "v1", "A", "dropped", "Uno", None),
    ],
    lake.comment_edits: [("c1", 1, 1, "hi", "hello"), ("c1", 2, 3, "hello", "Hello")],
    lake.subscribers_at_upload: [
        ("v1", "A", None, None, None),
        ("v2", "A", None, None, None),
        ("v7", "A", datetime(2024, 7, 4, 12), 1, 10),
    ],
    analytics.channel_details: [
        ("A", "Alpha", 10, 3, 100, 10, 4, 2, 0.1, "v1"),
        ("B", "Beta", None, 1, 0, 1, 0, 0, None, "v4"),
        ("C", "Gamma", 1, 0, 0, 0, 0, 0, None, None),
    ],
    analytics.top_videos_per_channel: [
        ("A", 1, "v1", "Bread bread news", 60, 0.6),
        ("A", 2, "v2", "Oven", 20, 0.2),
        ("A", 3, "v3", None, 20, 0.2),
    ],
    analytics.channels_active_in_year: [
        ("A", "Alpha", 1, NEW_YEARS_EVE, NEW_YEARS_EVE)
    ],
    analytics.publishing_rollup: [
        ("month", "A", 2022, 12, 1, 60, 6, 239),
        ("month", "A", 2023, 1, 2, 40, 4, 1300),
        ("year", "A", 2022, None, 1, 60, 6, 239),
        ("year", "A", 2023, None, 2, 40, 4, 1300),
        ("channel", "A", None, None, 3, 100, 10, 1539),
        ("total", None, None, None, 3, 100, 10, 1539),
    ],
    analytics.upload_cadence: [("A", 3, 48.0, 72.0, 2, DECEMBER)],
    analytics.duration_band_engagement: [
        ("short", None, 2, 40.0, 0.1, 2.0),
        ("medium", None, 1, 20.0, 0.2, 0.0),
        ("long", None, 1, 7.0, 0.0, 0.0),
        ("unknown", None, 1, None, None, 0.0),
    ],
    analytics.comment_latency: [
        ("v1", 0, 3, 2, 60.0, 1860.0),
        ("v2", 1, 0, 0, None, None),
        ("v3", 0, 0, 0, None, None),
    ],
    analytics.hashtag_trends: [
        ("bake", DECEMBER, 1, 60, 1),
        ("bake", JANUARY, 2, 40, 1),
    ],
    analytics.channel_keywords: [
        ("A", 1, "bread", 2, 2 * log(2)),
        ("A", 2, "oven", 1, log(2)),
        ("A", 3, "news", 1, 0.0),
        ("B", 1, "news", 1, 0.0),
    ],
    analytics.comment_bursts: [
        ("v1", datetime(2022, 12, 31, 0, 1), datetime(2022, 12, 31, 0, 31), 2, 2)
    ],
    analytics.channel_comment_trend: [
        ("A", date(2022, 12, 31), 3, 3, 3),
        ("A", date(2023, 1, 7), 1, 1, 4),
    ],
    analytics.pasted_comments: [
        (DUPLICATE_COMMENT_TEXT.lower(), 3, 3, 1, datetime(2022, 12, 31, 0, 31))
    ],
    analytics.top_commenters_per_channel: [
        ("A", 1, "bob", 2, 2),
        ("A", 2, "ann", 2, 1),
    ],
    analytics.commenter_retention: [(DECEMBER, 0, 2, 2, 1.0), (DECEMBER, 1, 1, 2, 0.5)],
    harvest.refetch_list: [
        (2, "channel", "B", 0, 1, "403"),
        (1, "video", "v2", 0, 0, None),
        (1, "comment", "v1", 1, 2, "timeout"),
    ],
    plans.upsert_latest_channels: [
        ("A", "New", 12, 3_000_000_000, None, 1, "P", "updated"),
        ("B", "Beta", None, None, None, 0, "PB", "unchanged"),
        ("C", "Gamma", 1, None, None, None, None, "unchanged"),
        ("N", "Newcomer", 1, None, None, 1, "P", "inserted"),
    ],
    warehouse.warehouse_integrity_audit: [
        ("channel_without_playlist", "C", None),
        ("playlist_without_channel", "PX", "X"),
        ("playlist_owner_differs", "PB", "A"),
        ("video_without_channel", "v5", "PZ"),
        ("comment_without_video", "c5", "gone"),
    ],
    warehouse.harvest_coverage: [
        ("A", 6, 3, 6, 4, 1, 0.5, 4 / 6),
        ("B", 0, 1, 0, 0, 0, None, None),
        ("C", None, 0, 0, 0, 0, None, None),
    ],
    warehouse.quarantined_snapshots: [
        ("videos", "v2", 1, 1, None, "bad_counter", False),
        ("channels", "A", 3, None, None, "bad_counter", False),
        ("videos", None, 5, 0, None, "missing_id", True),
    ],
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    folder = samples.write_folder(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)

    def assert_expected_rows(query) -> None:
        assert_same_rows(query(spark, folder), EXPECTED_ROWS[query])

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            query: pool.submit(assert_expected_rows, query) for query in EXPECTED_ROWS
        }


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_query_returns_expected_rows(comparisons, query):
    comparisons[query].result()
