"""Test the pipeline from landed files to lake documents with handcrafted responses. Malformed JSON is synthetic."""

import json
from datetime import datetime

import pytest

from channelmill import schemas
from channelmill.harvest import drift, paging, queries
from channelmill.harvest.documents import nest_documents
from channelmill.harvest.linking import get_accepted_harvests
from channelmill.lake.snapshots import extract_comment_snapshots
from channelmill.plans import importing, ingestion, lake_building
from channelmill.sources.dataset import Dataset
from channelmill.sources.lake_json import export_documents, import_documents
from channelmill.sources.scratch import Scratch
from channelmill.sources.table import Table
from tests import samples
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    make_response,
    make_channel_item,
    comment_item,
    harvest,
    page,
    playlist_item,
    make_video_item,
)


def test_rejects_report_first_error_per_failed_harvest(spark, tmp_path):
    missing_title_page = page(make_video_item(title=None))
    day_duration_page = page(make_video_item(duration="P1DT2H"))
    tables = samples.concat_tables(
        harvest(1, "a", v1=[]) | {"channel_responses": []},
        harvest(2, "a", v1=[])
        | {"channel_responses": [make_response(2, "UCa", error="timeout")]},
        harvest(3, "a", v1=[])
        | {"channel_responses": [make_response(3, "UCa", page())]},
        harvest(4, "a", v1=[])
        | {"playlist_responses": [make_response(4, "UUa", page()[:-1])]},
        harvest(5, "a", v1=[])
        | {
            "playlist_responses": [
                make_response(5, "UUa", page(playlist_item("v9"), {}))
            ]
        },
        harvest(6, "a", v2=[], v1=[])
        | {"video_responses": [make_response(6, "v1", missing_title_page)]},
        harvest(7, "a", v2=[], v1=[])
        | {"video_responses": [make_response(7, "v2", missing_title_page)]},
        harvest(8, "a", v1=[])
        | {"video_responses": [make_response(8, "v1", day_duration_page)]},
        harvest(9, "a", v1=[])
        | {
            "video_responses": [
                make_response(9, "v1", page()),
                make_response(9, "unasked", day_duration_page),
            ]
        },
        harvest(10, "a", v1=[]) | {"comment_responses": []},
    )
    expected = [
        (1, None, "channel_unanswered"),
        (2, "UCa", "channel_unanswered"),
        (3, "UCa", "channel_incomplete"),
        (4, "UUa", "playlist_unanswered"),
        (5, "UUa", "playlist_incomplete"),
        (6, "v2", "video_unanswered"),
        (7, "v2", "video_incomplete"),
        (8, "v1", "bad_duration"),
    ]
    assert_same_rows(
        queries.harvest_rejects(spark, samples.write_folder(tmp_path, **tables)),
        expected,
    )


def test_uses_earliest_successful_response_per_request(spark, tmp_path):
    attempts = [
        make_response(1, "UCa", page(make_channel_item("UUa", "late")), second=3),
        make_response(
            1,
            "UCa",
            page(make_channel_item("UUa", "failed")),
            error="timeout",
            second=0,
        ),
        make_response(
            1, "UCa", page(make_channel_item("UUa", "cut off"))[:-1], second=1
        ),
        make_response(1, "UCa", page(make_channel_item("UUa", "answer")), second=2),
    ]
    channels_df = queries.parse_channel_responses(
        spark, samples.write_folder(tmp_path, channel_responses=attempts)
    )
    assert collect_rows(channels_df) == [
        (1, "UCa", "answer", "5", "70", "", "2", "UUa")
    ]


def test_harvest_is_limited_to_fifty_videos_but_full_listing_is_not(spark, tmp_path):
    items = [playlist_item(f"v{n}") for n in range(53)]
    pages = [
        make_response(1, "UUa", page(*items[:52], more=True)),
        make_response(1, "UUa", page(items[52], items[0]), 1),
    ]
    folder = samples.write_folder(tmp_path, playlist_responses=pages)
    assert_same_rows(
        queries.list_playlist_videos(spark, folder),
        [(1, "UUa", n, f"v{n}") for n in range(50)],
    )
    expected = [(1, "UUa", f"v{n}", n, 1 if n else 2, True) for n in range(53)]
    assert_same_rows(queries.list_full_playlists(spark, folder), expected)


def test_long_listing_keeps_comments_up_to_first_error(
    spark, tmp_path, many_partitions
):
    page_count = 2 * paging.PAGES_PER_SLICE + 10

    def make_listing(video_id, *trailing_pages):
        bodies = [
            page(comment_item(f"c{n}"), more=True) for n in range(page_count)
        ] + list(trailing_pages)
        return [
            make_response(1, video_id, body, page_no)
            for page_no, body in enumerate(bodies)
        ]

    last_comment = comment_item(f"c{page_count}")
    dropped_comment = comment_item("lost")
    responses = [
        *make_listing(
            "ended", page(more=True), page(last_comment), page(dropped_comment)
        ),
        *make_listing(
            "gap", page(last_comment, more=True), None, page(dropped_comment)
        ),
        *make_listing(
            "broken",
            page(
                last_comment, comment_item("x", author=None), dropped_comment, more=True
            ),
            page(dropped_comment),
        ),
        make_response(1, "disabled", error="403 commentsDisabled"),
    ]
    folder = samples.write_folder(tmp_path, comment_responses=responses)
    assert_same_rows(
        queries.read_comment_pages(spark, folder).select(
            "video_id", "comment_pos", "comment_id"
        ),
        [
            (video_id, n, f"c{n}")
            for video_id in ("ended", "gap", "broken")
            for n in range(page_count + 1)
        ],
    )
    expected_failures = [
        (1, "gap", page_count + 1, "page_unanswered", page_count + 1),
        (1, "broken", page_count, "comment_incomplete", page_count + 1),
        (1, "disabled", 0, "page_unanswered", 0),
    ]
    assert_same_rows(queries.comment_paging_failures(spark, folder), expected_failures)


def test_build_lake_populates_all_fields_and_clears_reject_on_retry(spark, tmp_path):
    lake_path = str(tmp_path / "lake")
    rejects_path = str(tmp_path / "rejects")
    valid_harvest = harvest(1, "a", gone=["c0"], v1=["c1"]) | {
        "video_responses": [
            make_response(1, "gone", page()),
            make_response(1, "v1", page(make_video_item(commentCount=4))),
        ]
    }
    partial_harvest = harvest(3, "c", v3=[]) | {"comment_responses": []}
    first_day_tables = samples.concat_tables(
        valid_harvest, harvest(2, "b") | {"playlist_responses": []}, partial_harvest
    )
    lake_building.build_lake(
        spark,
        samples.write_folder(tmp_path / "first", **first_day_tables),
        lake_path,
        rejects_path,
    )
    non_fatal_reject = (3, "v3", "page_unanswered", False)
    assert_same_rows(
        Table(spark, rejects_path).read(),
        [(2, "UUb", "playlist_unanswered", True), non_fatal_reject],
    )

    second_day_folder = samples.write_folder(
        tmp_path / "second", **samples.concat_tables(valid_harvest, harvest(2, "b"))
    )
    assert collect_rows(
        lake_building.build_lake(
            spark, second_day_folder, lake_path, rejects_path
        ).select("harvest_id")
    ) == [(2,)]
    assert_same_rows(Table(spark, rejects_path).read(), [non_fatal_reject])

    valid_doc, retried_doc, partial_doc = sorted(
        collect_rows(Table(spark, lake_path).read())
    )
    comment = ("v1", "c1", "A comment", "@ann", samples.PUBLISHED)
    details = (samples.PUBLISHED, "00:01:00", 60, "https://example.com/small.jpg", None)
    video = ("v1", "A video", "", "4", "4", "0", "0", "0", *details, (comment,))
    assert valid_doc == (
        1,
        ("A channel", "UCa", "5", "70", "", "2", "UUa"),
        (video,),
        samples.START,
    )
    assert retried_doc[2] == ()
    assert partial_doc[2][0][-1] == ()


def test_since_filters_out_older_harvests(spark, tmp_path):
    folder = samples.write_folder(
        tmp_path,
        **samples.concat_tables(harvest(1, "a", v1=[]), harvest(2, "b", v2=[])),
    )
    recent_responses = Dataset(spark, folder).responses.since(2)
    assert [collect_rows(df.select("request_key")) for df in recent_responses] == [
        [(key,)] for key in ("UCb", "UUb", "v2", "v2")
    ]


def test_ingestion_quarantines_malformed_lines_and_processes_each_file_once(
    spark, tmp_path
):
    row = make_response(7, "UCa", 'cut "off\n é', second=0.000001)
    line = json.dumps(row, default=datetime.isoformat)
    malformed_lines = [line[:20], line + line, line.replace(": 7", ': "x"'), "{}"]
    for kind in schemas.RESPONSE_KINDS:
        (tmp_path / "landing" / kind).mkdir(parents=True)
    first_file = tmp_path / "landing" / "channel" / "first.jsonl"
    first_file.write_text("\n".join([line, *malformed_lines, "", line]))
    ingest_args = (spark, str(tmp_path / "landing"), str(tmp_path / "tables"))

    ingestion.ingest_landed_files(*ingest_args)
    first_file.with_name("second.jsonl").write_text(line)
    first_file.write_text(f"{line}\nnever read")
    ingestion.ingest_landed_files(*ingest_args)

    responses = Dataset(spark, str(tmp_path / "tables")).responses
    assert collect_rows(responses.channel) == [tuple(row.values())] * 3
    assert responses.video.isEmpty()
    quarantine_df = ingestion.damaged_lines(spark, str(tmp_path / "tables")).read()
    assert_same_rows(
        quarantine_df,
        [("channel", f"file:{first_file}", text) for text in malformed_lines],
    )


def test_lake_export_import_round_trip(spark, odd_folder, tmp_path):
    lake_df = Dataset(spark, odd_folder).lake
    export_documents(lake_df, str(tmp_path / "export"))
    assert_same_rows(import_documents(spark, str(tmp_path / "export")), lake_df)


def test_document_store_import_derives_harvest_ids_from_object_ids(spark, tmp_path):
    def make_export_line(object_id, comment_id):
        video = samples.lake_video("v1", [comment_id], Like_Count=0)
        return json.dumps(
            {
                "_id": {"$oid": object_id},
                "channel": {"Channel_Id": "UCa"},
                "videos": [video],
            }
        )

    # Synthetic ObjectIds: insert timestamp in seconds, five random bytes and a counter.
    later_id = "64000001" + "00" * 5 + "000001"
    earlier_id = "64000000" + "ff" * 5 + "000002"
    (tmp_path / "export.json").write_text(
        "\n".join(
            [make_export_line(later_id, "c2"), make_export_line(earlier_id, "c1")]
        )
    )
    import_args = (spark, str(tmp_path / "export.json"), str(tmp_path / "lake"))
    imported_df = lake_building.import_lake(*import_args).orderBy("harvest_id")

    expected = [
        (True, datetime(2023, 3, 2, 1, 46, second), ("0",)) for second in (40, 41)
    ]
    assert (
        collect_rows(
            imported_df.selectExpr(
                "harvest_id < 0", "harvested_at", "videos.Like_Count"
            )
        )
        == expected
    )
    assert collect_rows(
        extract_comment_snapshots(imported_df).select("comment_id")
    ) == [("c1",), ("c2",)]
    assert lake_building.import_lake(*import_args).isEmpty()


def test_build_lake_raises_on_missing_response_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="channel_responses"):
        lake_building.build_lake(
            spark, str(tmp_path), str(tmp_path / "lake"), str(tmp_path / "rejects")
        )


def test_late_comment_page_does_not_clear_reject_for_incomplete_document(
    spark, tmp_path
):
    lake_path = str(tmp_path / "lake")
    rejects_path = str(tmp_path / "rejects")
    pages = [
        make_response(1, "v1", page(comment_item("c1"), more=True)),
        make_response(1, "v1", page(comment_item("c2")), 1),
    ]
    for page_count in (1, 2):
        responses = harvest(1, "a", v1=[]) | {"comment_responses": pages[:page_count]}
        lake_building.build_lake(
            spark,
            samples.write_folder(tmp_path / str(page_count), **responses),
            lake_path,
            rejects_path,
        )
    assert collect_rows(
        extract_comment_snapshots(Table(spark, lake_path).read()).select("comment_id")
    ) == [("c1",)]
    assert_same_rows(
        Table(spark, rejects_path).read(), [(1, "v1", "page_unanswered", False)]
    )


def test_statistics_must_be_an_object_but_may_be_empty(spark, tmp_path):
    tables = samples.concat_tables(
        *(harvest(harvest_id, "a", v1=[]) for harvest_id in (1, 2))
    )
    tables["video_responses"][1] = make_response(
        2, "v1", page(make_video_item() | {"statistics": ""})
    )
    rejects_df = queries.harvest_rejects(
        spark, samples.write_folder(tmp_path, **tables)
    )
    assert_same_rows(rejects_df, [(2, "v1", "video_incomplete")])


def test_import_preserves_insert_order_and_deduplicates(spark, tmp_path):
    def make_export_line(object_id, **overrides):
        return json.dumps(
            {"_id": {"$oid": object_id}, "channel": {"Channel_Id": 7}, "other": [1.5]}
            | overrides
        )

    # Synthetic ObjectIds and intentionally malformed lines.
    earlier_id, later_id, latest_id = (
        f"6400000{second}" + digit * 16 for second, digit in enumerate("f0a")
    )
    numeric_fields = {
        "Like_Count": {"$numberInt": "0"},
        "Total_Time": {"$numberLong": "761"},
    }
    video = numeric_fields | {"View_Count": "x", "comments": []}
    invalid_lines = {
        make_export_line(earlier_id)[:30]: "not_an_object",
        make_export_line(earlier_id) + "]": "not_an_object",
        make_export_line(earlier_id.upper()): "no_object_id",
        make_export_line(earlier_id, channel="UCa"): "no_channel",
        make_export_line(earlier_id, videos="none"): "malformed_field",
        make_export_line(earlier_id, videos=[{"Total_Time": "5"}]): "malformed_field",
        make_export_line(
            earlier_id, videos=[{"comments": [{"Comment_Text": 1.0}]}]
        ): "malformed_field",
    }
    lines = [
        make_export_line(later_id, videos=[video]),
        *invalid_lines,
        make_export_line(earlier_id, videos=None),
        make_export_line(later_id),
    ]
    lake_path = samples.write_file(
        tmp_path / "lake.parquet", schemas.LAKE, [samples.document(40, "UCa", "UUa")]
    )
    imported_rows = []
    for file_name, file_lines in (
        ("first.jsonl", lines),
        ("second.jsonl", [make_export_line(latest_id), *lines]),
    ):
        (tmp_path / file_name).write_text("\n".join(file_lines))
        added_df = importing.import_document_export(
            spark, str(tmp_path / file_name), lake_path, json_lines=True
        )
        video_columns = (f"videos.{field}" for field in video)
        imported_rows += collect_rows(
            added_df.select(
                "harvest_id", "harvested_at", "channel.Channel_Id", *video_columns
            )
        )

    timestamps = [datetime(2023, 3, 2, 1, 46, second) for second in (40, 41, 42)]
    video_values = [[None] * 4, [["0"], [761], ["x"], [[]]], [None] * 4]
    assert_same_rows(
        imported_rows,
        [(41 + n, timestamps[n], "7", *video_values[n]) for n in range(3)],
    )
    assert_same_rows(
        importing.open_imported_objects_table(spark, lake_path).read(),
        [(earlier_id, 41), (later_id, 42), (latest_id, 43)],
    )
    assert_same_rows(
        importing.open_invalid_lines_table(spark, lake_path).read(),
        invalid_lines.items(),
    )
    assert Table(spark, lake_path).read().count() == 4


def test_schema_drift_counts_values_at_any_depth(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(drift, "LEVELS_PER_JOB", 2)
    nested_response = make_response(
        1,
        "v1",
        '{"items": [{"n": "1"}, {"n": "2"}, {"n": true, "\\u006e": 2.5}], "a.b": [[null]]}',
    )
    invalid_responses = [
        make_response(3, "v1", '{"items": {}}'),
        make_response(4, "v1", page(), error="500"),
        make_response(5, "v1", page() + "}"),
    ]
    valid_responses = [
        nested_response,
        nested_response,
        make_response(2, "v1", page(), second=9),
    ]
    folder = samples.write_folder(
        tmp_path, video_responses=valid_responses + invalid_responses
    )
    single_body_stats = (1, 0.5, samples.START, samples.START)
    expected = [
        ("$.items", "array", 2, 2, 1.0, samples.START, samples.START.replace(second=9)),
        ("$.items[]", "object", 3, *single_body_stats),
        ("$.items[].n", "string", 2, *single_body_stats),
        ("$.items[].n", "number", 1, *single_body_stats),
        ("$.a.b", "array", 1, *single_body_stats),
        ("$.a.b[]", "array", 1, *single_body_stats),
        ("$.a.b[][]", "null", 1, *single_body_stats),
    ]
    assert_same_rows(
        queries.response_schema_drift(spark, folder),
        [("video", *row) for row in expected],
    )


def test_schema_drift_counts_body_once_when_dotted_key_matches_nested_path(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(drift, "LEVELS_PER_JOB", 2)
    body = '{"items": [], "a.b": 1, "a": {"b": 2}}'
    folder = samples.write_folder(
        tmp_path, video_responses=[make_response(1, "v1", body)]
    )
    paths_df = queries.response_schema_drift(spark, folder).filter("path = '$.a.b'")
    assert_same_rows(paths_df.select("value_count", "body_count"), [(2, 1)])


def test_schema_drift_scales_task_count_with_input_size(spark, tmp_path, monkeypatch):
    body = page()
    monkeypatch.setattr(drift, "BYTES_PER_TASK", 20 * len(body))
    folder = samples.write_folder(
        tmp_path, video_responses=[make_response(n, "v1", body) for n in range(600)]
    )
    with Scratch(spark) as scratch:
        bodies_df = drift._count_values_per_body(
            Dataset(spark, folder).responses, scratch
        ).filter("path = '$'")
        task_sizes = [
            size
            for _, size in bodies_df.selectExpr("input_file_name() AS task")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(task_sizes) == 600 and max(task_sizes) <= 40


def test_nested_documents_match_lake_columns_without_duplicate_comments_column(
    spark, empty_folder
):
    with Scratch(spark) as scratch:
        linked, pages = lake_building.parse_and_materialize(
            Dataset(spark, empty_folder).responses, scratch
        )
        assert sorted(
            nest_documents(get_accepted_harvests(linked), pages).columns
        ) == sorted(schemas.LAKE.names)
