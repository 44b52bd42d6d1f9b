"""Streaming tests with hand-written input: late and duplicate rows, restarts, and batch replay after a crash."""

import json
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from channelmill import cli, schemas
from channelmill.harvest.paging import comment_pages
from channelmill.plans import ingestion, lake_building
from channelmill.sources.table import Partitioning, Table
from channelmill.sources.warehouse import Warehouse
from channelmill.streaming import loads, monitors
from channelmill.streaming.files import StreamSettings
from tests import samples
from tests.comparing import assert_same_rows
from tests.reads import recorded_scans, filter_scans
from tests.samples import (
    START,
    make_response,
    comment_item,
    document,
    harvest,
    lake_video,
    page,
    playlist_item,
    make_video_item,
)


class StreamHarness:
    """Manage a landing folder and a stream that is restarted for each batch of input files."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.files = count()
        self.landing = str(root / "landing")
        self.output = str(root / "output")
        self.settings = StreamSettings(str(root / "checkpoint"))
        for kind in schemas.RESPONSE_KINDS:
            (root / "landing" / kind).mkdir(parents=True)

    def land(self, schema=schemas.RESPONSE, **rows_by_folder: list[dict]) -> None:
        for name, rows in rows_by_folder.items():
            folder = self.root / "landing" / name.removesuffix("_responses")
            samples.write_file(folder / f"{next(self.files)}.parquet", schema, rows)

    def run(self, job, *locations: str) -> None:
        job(
            self.spark, self.landing, *locations, self.output, self.settings
        ).awaitTermination()

    def crash(self, job, *locations: str) -> None:
        """Simulate a crash after a batch writes its output but before it is recorded in the commit log."""
        self.run(job, *locations)
        commits_dir = self.root / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()

    def result(self):
        return Table(self.spark, self.output).read()


@pytest.fixture
def feed(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamHarness(spark, tmp_path)


def at(offset_seconds: float):
    return START + timedelta(seconds=offset_seconds)


def test_late_responses_complete_update_and_delete_documents(feed):
    def read_documents():
        return feed.result().selectExpr(
            "harvest_id", "videos.Video_Name", "flatten(videos.comments).Comment_Id"
        )

    partial_harvest = harvest(1, "a", v1=["c1"])
    late_details = partial_harvest.pop("video_responses")
    feed.land(
        **samples.concat_tables(
            partial_harvest,
            harvest(2, "b", v2=[]),
            harvest(3, "c", v3=[]),
            harvest(4, "d"),
        )
    )
    feed.crash(loads.build_lake)
    assert_same_rows(read_documents(), [(2, ["v2"], []), (3, ["v3"], []), (4, [], [])])

    earlier_responses = [
        make_response(2, "v2", page(make_video_item("earlier")), second=-1),
        make_response(3, "v3", page(make_video_item(duration="P0D")), second=-1),
    ]
    feed.land(video=late_details + earlier_responses)
    feed.run(loads.build_lake)
    assert_same_rows(
        read_documents(), [(1, ["v1"], ["c1"]), (2, ["earlier"], []), (4, [], [])]
    )


def select_comment_ids(feed):
    return feed.result().selectExpr("harvest_id", "flatten(videos.comments).Comment_Id")


def test_batch_reads_bodies_from_each_received_file_once(spark, feed):
    feed.land(**harvest(1, "a", v1=["c1"], v2=["c2"]))
    with recorded_scans(spark) as scans:
        feed.run(loads.build_lake)
    assert [scan.files for scan in filter_scans(scans, "/received]", "body:")] == [
        1,
        1,
        1,
        1,
    ]
    assert len(filter_scans(scans, "/received]")) == 6
    assert not filter_scans(scans, "/step-", "Comment_Text")
    assert_same_rows(select_comment_ids(feed), [(1, ["c1", "c2"])])


def test_comments_are_not_parsed_until_their_harvest_is_accepted(feed, monkeypatch):
    parsed_harvest_ids = []

    def comment_pages_spy(responses):
        parsed_harvest_ids.append(
            sorted(row.harvest_id for row in responses.select("harvest_id").collect())
        )
        return comment_pages(responses)

    monkeypatch.setattr(lake_building, "comment_pages", comment_pages_spy)
    partial_harvest = harvest(1, "a", v1=["c1"])
    late_details = partial_harvest.pop("video_responses")
    for batch in (partial_harvest, harvest(2, "b", v2=["c2"]), {"video": late_details}):
        feed.land(**batch)
        feed.run(loads.build_lake)
    assert parsed_harvest_ids == [[], [2], [1]]
    assert_same_rows(select_comment_ids(feed), [(1, ["c1"]), (2, ["c2"])])


def test_documents_stay_unique_despite_nulls_duplicates_empty_files_and_date_change(
    feed,
):
    complete = samples.concat_tables(
        harvest(-5, "a", v1=["c1"]), harvest(2**40 + 1, "b", v2=["c2"])
    )
    orphans = {
        "comment_responses": [
            make_response(-5, None, page(comment_item("c3"))),
            make_response(9, "v9", page_no=None),
        ]
    }
    previous_day_response = make_response(
        -5, "UCa", page(samples.make_channel_item("UUa")), second=-86_400
    )
    batches = samples.concat_tables(
        complete, complete, harvest(None, "c", v3=["c4"]), orphans
    ), {"video": []}
    for batch in (*batches, {"channel": [previous_day_response]}):
        feed.land(**batch)
        feed.run(loads.build_lake)
        assert_same_rows(select_comment_ids(feed), [(-5, ["c1"]), (2**40 + 1, ["c2"])])
    assert_same_rows(feed.result().select("harvested_at"), [(at(-86_400),), (START,)])


def test_responses_stored_with_different_partitioning_are_still_used(spark, feed):
    partial_harvest = harvest(1, "a", v1=["c1"])
    late_details = partial_harvest.pop("video_responses")
    feed.land(**partial_harvest)
    feed.run(loads.build_lake)
    Table(spark, f"{feed.settings.checkpoint}/received").create(
        Partitioning("harvest_range", "harvest_id")
    )
    feed.land(video=late_details)
    feed.run(loads.build_lake)
    assert_same_rows(select_comment_ids(feed), [(1, ["c1"])])


def test_migration_is_idempotent_for_replayed_and_duplicate_documents(spark, feed):
    first_doc = document(
        1, "UCa", "UUa", [lake_video("v1", ["c1", None], Video_Name="first")]
    )
    feed.land(schemas.LAKE, documents=[first_doc])
    feed.crash(loads.migrate_lake)
    feed.land(
        schemas.LAKE,
        documents=[
            document(2, "UCa", "UUa", [lake_video("v1", ["c1", "c2"])]),
            first_doc,
        ],
    )
    feed.run(loads.migrate_lake)

    warehouse = Warehouse(spark, feed.output)
    assert [
        df.count() for df in (*warehouse.read(), warehouse.quarantine().read())
    ] == [1, 1, 1, 2, 1]
    assert warehouse.read().videos.first().video_name == "first"


def test_each_new_comment_is_emitted_once(feed, tmp_path):
    warehouse = samples.write_folder(
        tmp_path / "warehouse", stored_comments=[{"comment_id": "stored"}]
    )
    items = (
        comment_item("stored"),
        comment_item("c2", text=None),
        comment_item("c1", "first"),
    )
    feed.land(comment=[make_response(1, "v1", page(*items), page_no=5)] * 2)
    feed.crash(loads.new_comments, warehouse)
    feed.land(
        comment=[
            make_response(
                2, "v1", page(comment_item("c1", "again"), comment_item("c2", "whole"))
            )
        ]
    )
    feed.run(loads.new_comments, warehouse)
    assert_same_rows(
        feed.result().select("comment_id", "comment_text"),
        [("c1", "first"), ("c2", "whole")],
    )


def test_older_response_does_not_overwrite_newer_counters(feed):
    newer_body = page(make_video_item(viewCount=9, likeCount="x"))
    feed.land(
        video=[
            make_response(1, "v1", newer_body, second=5),
            make_response(1, "v2", newer_body, second=5),
        ]
    )
    feed.crash(monitors.latest_video_stats)
    feed.land(
        video=[
            make_response(2, "v1", page(), second=4),
            make_response(2, "v2", page(), second=5),
        ]
    )
    feed.run(monitors.latest_video_stats)
    assert_same_rows(
        feed.result(),
        [("v1", 1, at(5), True, 9, None, 0), ("v2", 2, at(5), False, None, None, None)],
    )


def test_call_health_deduplicates_and_counts_late_rows_by_event_hour(feed):
    quota_error = make_response(1, "v1", error="403 quotaExceeded")
    nine_days = 9 * 86_400
    feed.land(
        video=[quota_error, make_response(2, "v1", second=nine_days)],
        comment=[quota_error],
    )
    feed.crash(monitors.call_health)
    feed.land(video=[quota_error, make_response(1, "v1", second=3599.5)])
    feed.run(monitors.call_health)
    expected = [
        ("video", START, 2, 1, 1, 0.5),
        ("video", at(nine_days), 1, 0, 0, 0.0),
        ("comment", START, 1, 1, 1, 1.0),
    ]
    assert_same_rows(feed.result(), expected)


def test_stream_reads_fetcher_json_lines(feed):
    line = json.dumps(
        make_response(1, "v1", page(make_video_item(viewCount=9))),
        default=datetime.isoformat,
    )
    # The truncated line is synthetic test data.
    Path(feed.landing, "video", "landed.jsonl").write_text(f"{line[:20]}\n{line}")
    path_args = [
        "--landing",
        feed.landing,
        "--output",
        feed.output,
        "--checkpoint",
        feed.settings.checkpoint,
    ]
    cli.main(["stream-video-stats", *path_args, "--json-lines", "--partitions", "1"])
    assert_same_rows(feed.result(), [("v1", 1, START, True, 9, 0, 0)])
    malformed_df = ingestion.damaged_lines(feed.spark, feed.settings.checkpoint).read()
    assert_same_rows(malformed_df.select("kind", "line"), [("video", line[:20])])
    assert any(Path(feed.settings.checkpoint, "state").rglob("*.changelog"))
    assert feed.spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_listings_join_details_regardless_of_arrival_order(feed):
    listing = make_response(
        1,
        "UUa",
        page(*map(playlist_item, ["early", "edge", "slow", "before", None])),
        second=300,
    )
    feed.land(
        video=[
            make_response(1, "early", page(), second=300),
            make_response(1, "before", page(), second=299),
        ]
    )
    feed.run(monitors.link_video_responses)
    feed.land(playlist=[listing])
    feed.crash(monitors.link_video_responses)
    feed.land(
        video=[
            make_response(1, "edge", page(), second=900),
            make_response(1, "slow", page(), second=900.000001),
        ]
    )
    feed.run(monitors.link_video_responses)
    response_timestamps = {
        "early": at(300),
        "edge": at(900),
        "slow": None,
        "before": None,
    }
    assert_same_rows(
        feed.result(),
        [(1, video_id, at(300), ts) for video_id, ts in response_timestamps.items()],
    )


def test_video_reenters_leaderboard_with_full_count(spark, feed, tmp_path):
    videos = [{"video_id": "a", "video_name": "A"}, {"video_id": "b"}]
    warehouse = samples.write_folder(tmp_path / "warehouse", stored_videos=videos)
    settings = StreamSettings(feed.settings.checkpoint, interval="0 seconds")
    stream = monitors.top_commented(
        spark, feed.landing, warehouse, feed.output, settings, count=1
    )
    try:
        for video_ids, top_video in [
            ("aabxxx", ("a", "A", 2)),
            ("bb", ("b", None, 3)),
            ("a", ("a", "A", 3)),
        ]:
            comments = [
                {"video_id": video_id, "comment_published_date": samples.PUBLISHED}
                for video_id in video_ids
            ]
            feed.land(schemas.COMMENTS.schema, comments=comments)
            stream.processAllAvailable()
            assert_same_rows(feed.result(), [(date(2023, 5, 1), 1, *top_video)])
    finally:
        stream.stop()
