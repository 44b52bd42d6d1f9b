"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from channelmill.analytics import queries as analytics
from channelmill.harvest import queries as harvest
from channelmill.harvest.linking import link_responses
from channelmill.lake import queries as lake
from channelmill.lake.snapshots import video_history
from channelmill.sources.dataset import Dataset
from tests.comparing import get_final_plan


@pytest.fixture
def plan_of(spark, configure, odd_folder):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    return lambda query: get_final_plan(query(spark, odd_folder))


def extract_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (\S+)", plan))


@pytest.mark.parametrize("query", [lake.trending_videos])
def test_top_n_queries_avoid_global_sort(plan_of, query):
    plan = plan_of(query)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.top_videos_per_channel,
        analytics.top_commenters_per_channel,
        analytics.search_videos,
        analytics.channel_keywords.__wrapped__,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    plan = plan_of(query)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


def test_video_jobs_prune_comment_text_from_lake_scans(plan_of):
    assert not re.search(
        r"comments|Description", extract_read_schemas(plan_of(lake.trending_videos))
    )
    history_plan = plan_of(
        lambda spark, folder: video_history(Dataset(spark, folder).lake_outline)
    )
    assert "Comment_Text" not in extract_read_schemas(history_plan)


@pytest.mark.parametrize(
    "query",
    [
        harvest.parse_video_responses,
        harvest.read_comment_pages,
        harvest.list_full_playlists,
    ],
)
def test_each_response_body_is_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json(") == 1


def test_link_responses_shuffles_responses_once(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(
        lambda spark, folder: link_responses(Dataset(spark, folder).responses)
    )
    # Expect one shuffle to list the harvests, plus one for each side of every join.
    assert (plan.count("Join"), plan.count("Exchange")) == (3, 7)
