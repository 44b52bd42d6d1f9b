"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from channelmill.analytics import queries, sketches
from channelmill.analytics.sql import TIMESTAMPED_CTES
from tests.comparing import assert_matches_sql, connect_duckdb, collect_rows


@pytest.fixture(params=["large_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(df, sql: str, folder: str) -> None:
    """Assert that the first two columns (key and count) are exact and the rest are within max(5%, 2)."""
    exact_rows = sorted(
        connect_duckdb(folder).sql(f"WITH {TIMESTAMPED_CTES} {sql}").fetchall()
    )
    for actual, expected in zip(sorted(collect_rows(df)), exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        for estimate, exact in zip(actual[2:], expected[2:], strict=True):
            assert abs(estimate - exact) <= max(0.05 * exact, 2) and (
                estimate == 0
            ) == (exact == 0)


def test_channel_audiences(spark, folder):
    sql = """
        SELECT channel_id, count(author), count(DISTINCT author)
        FROM stored_channels LEFT JOIN channel_comments USING (channel_id) GROUP BY ALL
    """
    assert_estimates_within_tolerance(
        queries.approx_channel_audience(spark, folder), sql, folder
    )


def test_daily_and_rolling_audiences(spark, folder):
    sql = """
        SELECT DISTINCT written::DATE, count(*) OVER one_day, count(DISTINCT author) OVER one_day,
               count(DISTINCT author) OVER (ORDER BY written::DATE RANGE INTERVAL 27 DAY PRECEDING)
        FROM comments WHERE author IS NOT NULL AND written IS NOT NULL
        WINDOW one_day AS (PARTITION BY written::DATE)
    """
    assert_estimates_within_tolerance(
        queries.approx_rolling_audience(spark, folder), sql, folder
    )


def test_no_frequent_commenter_is_missed(spark, folder):
    sql = """
        SELECT comment_author, count(*) AS approx_comments, (sum(count(*)) OVER ())::BIGINT AS total_comments
        FROM stored_comments WHERE comment_author != '' GROUP BY comment_author QUALIFY 500 * count(*) >= total_comments
    """
    assert_matches_sql(queries.approx_frequent_commenters(spark, folder), sql, folder)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = connect_duckdb(folder).sql(f"""
        WITH {TIMESTAMPED_CTES}
        SELECT (year(published), metric), list(value ORDER BY value)
        FROM dated_videos UNPIVOT (value FOR metric IN (view_count, like_count, duration_seconds)) GROUP BY ALL
    """)
    values_by_group = dict(groups.fetchall())
    percentiles = collect_rows(queries.approx_video_percentiles(spark, folder))
    assert len(percentiles) == len(values_by_group) * len(sketches.PERCENTILES)
    for year, metric, percentile, count, value in percentiles:
        values = values_by_group[year, metric]
        assert count == len(values) and value in values
        assert bisect_left(values, value) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.001) * count - 1


def test_percentiles_stay_within_tolerance_after_sketch_compaction(spark):
    num_rows = 500_000
    videos_df = spark.range(0, num_rows, numPartitions=8).selectExpr(
        "'2023-01-01T00:00:00Z' AS published_at",
        *(f"id AS {metric}" for metric in sketches.VIDEO_METRICS),
    )
    for _, _, percentile, _, value in collect_rows(
        sketches.estimate_video_percentiles(videos_df)
    ):
        assert abs(value - percentile / 100 * num_rows) <= 0.001 * num_rows
