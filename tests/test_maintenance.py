"""Tests for the persisted output and idempotency of jobs that rewrite tables."""

import pytest

from channelmill import schemas
from channelmill.plans import maintenance
from channelmill.sources.dataset import Dataset
from channelmill.sources.table import Table
from channelmill.warehouse.nesting import video_documents
from tests import samples
from tests.comparing import assert_same_rows, get_final_plan, collect_rows
from tests.samples import (
    make_response,
    comment_item,
    document,
    lake_video,
    page,
    make_video_item,
)


def make_stored_comment(comment_id, video_id, text="A comment") -> dict:
    return dict(
        zip(
            schemas.COMMENTS.columns,
            (comment_id, video_id, text, "@ann", samples.PUBLISHED),
        )
    )


def test_compaction_deduplicates_documents_and_partitions_by_month(
    spark, odd_folder, tmp_path
):
    original_df = Dataset(spark, odd_folder).lake
    lake_path = (
        Dataset(spark, odd_folder).lake_table.copy_to(str(tmp_path / "lake")).path
    )
    for _ in range(2):
        maintenance.compact_lake(spark, lake_path)
    assert_same_rows(Table(spark, lake_path).read(), set(collect_rows(original_df)))
    expected_partitions = {
        f"harvest_month={harvested_at:%Y-%m}-01"
        for (harvested_at,) in collect_rows(original_df.select("harvested_at"))
    }
    assert {
        path.name for path in (tmp_path / "lake").glob("harvest_month=*")
    } == expected_partitions

    Table(spark, lake_path).append(
        samples.make_df(spark, schemas.LAKE, [document(4000, "UCa", "UUa")])
    )
    month_df = (
        Table(spark, lake_path)
        .read_partitions()
        .filter("harvest_month = DATE '2035-06-01'")
        .select("harvest_id")
    )
    assert collect_rows(month_df) == [
        (4000,)
    ] and "PartitionFilters: [isnotnull(harvest_month" in get_final_plan(month_df)


def test_refresh_upserts_latest_valid_snapshot(spark, tmp_path):
    documents = [
        document(
            1,
            "UCa",
            "UUa",
            [lake_video("v1", View_Count="5"), lake_video("v1", View_Count="3")],
        ),
        document(
            2, "UCa", "UUa", [lake_video("v1", View_Count="many"), lake_video("v3")]
        ),
    ]
    stored_videos = [
        {"video_id": "v1", "view_count": 9},
        {"video_id": "v2", "view_count": 9},
    ]
    folder = samples.write_folder(
        tmp_path, lake_documents=documents, stored_videos=stored_videos
    )
    first_run_df, second_run_df = (
        maintenance.refresh_videos(spark, f"{folder}/lake_documents.parquet", folder)
        for _ in range(2)
    )
    assert_same_rows(
        first_run_df.select("video_id", "action"),
        [("v1", "updated"), ("v2", "unchanged"), ("v3", "inserted")],
    )
    assert set(collect_rows(second_run_df.select("action"))) == {("unchanged",)}
    refreshed_df = Dataset(spark, folder).videos.select("video_id", "view_count")
    assert_same_rows(refreshed_df, [("v1", 3), ("v2", 9), ("v3", None)])


def test_sync_comments_applies_only_latest_complete_listing(spark, tmp_path):
    responses = [
        make_response(1, "v1", page(comment_item("deleted"))),
        make_response(
            2,
            "v1",
            page(
                comment_item("kept"),
                comment_item("edited", "new"),
                comment_item("added"),
            ),
        ),
        make_response(3, "v1", page(comment_item("unfinished"), more=True)),
        make_response(3, "v2", error="timeout"),
    ]
    unchanged_comments = [
        make_stored_comment("kept", "v1"),
        make_stored_comment("unproven", "v2"),
        make_stored_comment("stray", None),
    ]
    stored_comments = [
        *unchanged_comments,
        make_stored_comment("edited", "v1"),
        make_stored_comment("deleted", "v1"),
    ]
    folder = samples.write_folder(
        tmp_path, comment_responses=responses, stored_comments=stored_comments
    )

    changes_df = maintenance.sync_comments(spark, folder, folder).select(
        "comment_id", "action"
    )
    assert_same_rows(
        changes_df,
        [("added", "inserted"), ("edited", "updated"), ("deleted", "deleted")],
    )
    expected = [
        *unchanged_comments,
        make_stored_comment("edited", "v1", "new"),
        make_stored_comment("added", "v1"),
    ]
    assert_same_rows(Dataset(spark, folder).comments, expected)
    assert maintenance.sync_comments(spark, folder, folder).isEmpty()


def test_purge_interrupted_between_table_writes_completes_on_rerun(
    spark, tmp_path, monkeypatch
):
    responses = [
        make_response(1, "gone", page()),
        make_response(2, "gone", error="timeout"),
        make_response(1, "back", page()),
        make_response(2, "back", page(make_video_item())),
    ]
    comments = [
        make_stored_comment("c1", "gone"),
        make_stored_comment("c2", "back"),
        make_stored_comment("c3", None),
    ]
    videos = [{"video_id": "gone", "video_name": "Gone"}, {"video_id": "back"}]
    folder = samples.write_folder(
        tmp_path,
        video_responses=responses,
        stored_videos=videos,
        stored_comments=comments,
    )
    original_replace = Table.replace

    def fail_on_videos_replace(table, df):
        if table.schema == schemas.VIDEOS.schema:
            raise InterruptedError
        return original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_videos_replace)
        maintenance.purge_unavailable_videos(spark, folder, folder)

    assert collect_rows(
        maintenance.purge_unavailable_videos(spark, folder, folder)
    ) == [("gone", "Gone", 1, 0)]
    assert maintenance.purge_unavailable_videos(spark, folder, folder).isEmpty()
    assert_same_rows(Dataset(spark, folder).comments, comments[1:])
    assert collect_rows(Dataset(spark, folder).videos.select("video_id")) == [("back",)]


def test_video_documents_paginate_comments_in_order_without_gaps_or_duplicates(
    spark, odd_folder, many_partitions
):
    dataset, page_size = Dataset(spark, odd_folder), 7
    sorted_by_id = sorted(collect_rows(dataset.comments))
    newest_first = sorted(
        sorted_by_id,
        key=lambda comment: (comment[4] is not None, comment[4] or ""),
        reverse=True,
    )
    expected = []
    for (video_id,) in collect_rows(dataset.videos.select("video_id")):
        video_comments = [
            (comment[0], *comment[2:])
            for comment in newest_first
            if comment[1] == video_id
        ]
        page_offsets = range(0, max(len(video_comments), 1), page_size)
        expected += [
            (video_id, offset // page_size, video_comments[offset : offset + page_size])
            for offset in page_offsets
        ]
    documents_df = video_documents(
        dataset.channels, dataset.videos, dataset.comments, page_size
    )
    assert_same_rows(documents_df.select("video_id", "page_no", "comments"), expected)
