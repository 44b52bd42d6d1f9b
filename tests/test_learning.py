"""Tests for model quality on held-out data, data leakage, and handling of edge-case and empty tables."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.analytics.sql import TIMESTAMPED_CTES
from channelmill.learning import (
    forecasting,
    queries,
    recommending,
    segments,
    spam,
    topics,
    views,
)
from channelmill.sources.dataset import Dataset
from tests import samples
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows

HELD_OUT_DAY_PATTERN = r"-(05|10|15|20|25|30)T"


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_video_views,
        queries.forecast_video_views,
        queries.classify_spam_comments,
        queries.recommend_channels,
        queries.segment_channels,
        queries.video_topics,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


def test_view_predictions_beat_training_mean_baseline(spark, large_folder, tmp_path):
    predictions_pdf = queries.predict_video_views(
        spark, large_folder, str(tmp_path / "model")
    ).toPandas()
    [(held_out_count, training_mean)] = connect_duckdb(large_folder).sql(f"""
        WITH {TIMESTAMPED_CTES}
        SELECT count(*) FILTER (day(published) % 5 = 0), avg(ln(1 + view_count)) FILTER (day(published) % 5 != 0)
        FROM dated_videos WHERE view_count >= 0
    """).fetchall()
    model_error, baseline_error = (
        np.linalg.norm(predictions_pdf.log_views - prediction)
        for prediction in (predictions_pdf.predicted_log_views, training_mean)
    )
    assert (
        len(predictions_pdf) == held_out_count
        and (tmp_path / "model" / "metadata").exists()
    )
    assert model_error <= 0.8 * baseline_error


def test_held_out_counters_do_not_leak_into_view_predictions(spark, odd_folder):
    dataset = Dataset(spark, odd_folder)
    is_held_out = F.col("published_at").rlike(HELD_OUT_DAY_PATTERN) & (
        F.col("view_count") >= 0
    )
    modified_df = dataset.videos.withColumns(
        {
            c: F.when(is_held_out, 77).otherwise(F.col(c))
            for c in schemas.VIDEOS.counters
        }
    )
    before, after = (
        collect_rows(views.predict_views(dataset.channels, df).drop("log_views"))
        for df in (dataset.videos, modified_df)
    )
    assert before and all(math.isfinite(prediction) for _, prediction in before)
    assert_same_rows(before, after)


def test_forecasts_beat_last_value_baseline(spark, large_folder):
    log_views_pdf = np.log1p(
        queries.forecast_video_views(spark, large_folder)
        .drop("video_id", "target_at")
        .toPandas()
    )
    model_error, baseline_error = (
        (log_views_pdf.actual_views - prediction).abs().mean()
        for prediction in (log_views_pdf.predicted_views, log_views_pdf.last_views)
    )
    assert len(log_views_pdf) >= 500
    assert model_error <= 0.5 * baseline_error


def test_forecast_extrapolates_growth_and_ignores_counts_after_cutoff(spark):
    def run_forecast(future_views: int) -> tuple:
        views_by_day = {0: 10_000, 3: 20_000, 15: future_views}
        documents = [
            samples.document(
                day,
                "UCa",
                "UUa",
                [
                    samples.lake_video(
                        "v1",
                        View_Count=str(view_count),
                        Published_At="2024-07-01T00:00:00Z",
                    )
                ],
            )
            for day, view_count in views_by_day.items()
        ]
        return collect_rows(
            forecasting.forecast_views(
                samples.make_df(spark, schemas.LAKE, documents), datetime(2024, 7, 10)
            )
        )[0]

    assert run_forecast(5) == (
        "v1",
        datetime(2024, 7, 16),
        20_000,
        5,
        pytest.approx(40_000, rel=0.001),
    )
    assert run_forecast(5)[-1] == run_forecast(10**9)[-1]


def test_forecasts_are_finite_for_edge_case_counts(spark, odd_folder):
    forecasts = collect_rows(
        queries.forecast_video_views(spark, odd_folder).select("predicted_views")
    )
    assert forecasts and all(0 <= forecast < math.inf for (forecast,) in forecasts)


def test_spam_scores_meet_auc_threshold_on_held_out_data(spark, large_folder):
    held_out_pdf = (
        queries.classify_spam_comments(spark, large_folder)
        .where("held_out AND label IS NOT NULL")
        .toPandas()
    )
    spam_count = held_out_pdf.label.sum()
    non_spam_count = (~held_out_pdf.label).sum()
    u_statistic = (
        held_out_pdf.spam_score.rank()[held_out_pdf.label].sum()
        - spam_count * (spam_count + 1) / 2
    )
    assert u_statistic / (spam_count * non_spam_count) >= 0.85


def test_held_out_labels_do_not_leak_into_spam_scores(spark, odd_folder):
    dataset = Dataset(spark, odd_folder)
    scored_df = spam.score_comments(dataset.comments, dataset.comment_labels)
    training_labels_df = dataset.comment_labels.join(
        scored_df.where("held_out").select("comment_id"), "comment_id", "left_anti"
    )
    assert (
        scored_df.where("spam_score BETWEEN 0 AND 1").count()
        == dataset.comments.count()
    )
    assert_same_rows(
        scored_df.drop("label"),
        spam.score_comments(dataset.comments, training_labels_df).drop("label"),
    )


def test_label_is_majority_of_non_null_votes(spark):
    votes = {
        "a": [True, True, False],
        "b": [True, False],
        "c": [None],
        "d": [False, None],
    }
    vote_rows = [
        (comment_id, vote) for comment_id in votes for vote in votes[comment_id]
    ]
    labels_df = spam.get_majority_labels(
        samples.table(spark, "comment_id string, is_spam boolean", vote_rows)
    )
    assert_same_rows(labels_df, [("a", True), ("b", None), ("c", None), ("d", False)])


def get_validated_recommendations(spark, folder: str) -> tuple[dict, dict, dict]:
    """Return each author's recommended, training-period and held-out channels.

    Assert that each active author gets five unseen channels, or all of them if fewer remain.
    """
    training_channels = defaultdict(set)
    held_out_channels = defaultdict(set)
    recommendations = defaultdict(list)
    interactions = connect_duckdb(folder).sql(f"""
        WITH {TIMESTAMPED_CTES} SELECT author, channel_id, written < '2023-10-01' FROM channel_comments
        WHERE author IS NOT NULL AND written IS NOT NULL
    """)
    for author, channel, is_training in interactions.fetchall():
        (training_channels if is_training else held_out_channels)[author].add(channel)
    for author, *entry in sorted(
        collect_rows(queries.recommend_channels(spark, folder))
    ):
        recommendations[author].append(entry)

    candidates = set().union(*training_channels.values())
    assert set(recommendations) == {
        author
        for author, seen in training_channels.items()
        if 2 <= len(seen) < len(candidates)
    }
    for author, entries in recommendations.items():
        ranks, channels, scores = map(list, zip(*entries))
        unseen = candidates - training_channels[author]
        assert ranks == list(range(1, min(5, len(unseen)) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(unseen.intersection(channels)) == len(channels)
    return (
        {
            author: [entry[1] for entry in entries]
            for author, entries in recommendations.items()
        },
        training_channels,
        held_out_channels,
    )


def test_recommendations_beat_popularity_baseline(spark, large_folder):
    recommendations, training_channels, held_out_channels = (
        get_validated_recommendations(spark, large_folder)
    )
    audience_sizes = Counter(
        channel for seen in training_channels.values() for channel in seen
    )
    popular_channels = sorted(
        audience_sizes, key=lambda channel: (-audience_sizes[channel], channel)
    )
    model_hits = sum(
        not held_out_channels[author].isdisjoint(channels)
        for author, channels in recommendations.items()
    )
    baseline_hits = sum(
        not held_out_channels[author].isdisjoint(
            [
                channel
                for channel in popular_channels
                if channel not in training_channels[author]
            ][:5]
        )
        for author in recommendations
    )
    assert model_hits > 1.5 * baseline_hits


@pytest.mark.parametrize(
    "folder, block",
    [("odd_folder", 3), ("small_folder", 64), ("large_folder", 1 << 18)],
)
def test_recommendations_match_brute_force_scoring(
    spark, request, monkeypatch, folder, block
):
    original_fit = recommending._factors
    captured_factors = []

    def capture_factors(visits, iterations):
        authors_df, channels_df = original_fit(visits, iterations)
        captured_factors.extend(
            [
                authors_df.where("visits > 1").collect(),
                channels_df.orderBy("channel_id").collect(),
            ]
        )
        return authors_df, channels_df

    monkeypatch.setattr(recommending, "_factors", capture_factors)
    monkeypatch.setattr(recommending, "BLOCK_CHANNELS", block)
    recommendations, training_channels, _ = get_validated_recommendations(
        spark, request.getfixturevalue(folder)
    )
    authors, channels = captured_factors
    channel_ids = np.array([row.channel_id for row in channels])
    channel_factors = np.array([row.profile for row in channels])
    expected = {}
    for row in authors:
        seen, scores = (
            training_channels[row.comment_author],
            (channel_factors * row.taste).cumsum(axis=1)[:, -1],
        )
        ranked_ids = channel_ids[
            np.argsort(-scores, kind="stable")[: len(seen) + 5]
        ].tolist()
        if unseen := [
            channel_id for channel_id in ranked_ids if channel_id not in seen
        ]:
            expected[row.comment_author] = unseen[:5]
    match_count = sum(
        len(set(top_channels).intersection(recommendations[author]))
        for author, top_channels in expected.items()
    )
    assert match_count == sum(map(len, expected.values()))
    assert recommendations == expected


def test_recommends_remaining_channels_when_few_are_unseen(spark, odd_folder):
    recommendations, _, _ = get_validated_recommendations(spark, odd_folder)
    assert recommendations


def test_segments_are_compact_ordered_and_converged(spark, large_folder):
    channels_df = queries.segment_channels(spark, large_folder).join(
        Dataset(spark, large_folder).channels, "channel_id"
    )
    channels_pdf = channels_df.toPandas()
    log_features = np.log1p(
        channels_pdf[list(segments.FEATURE_COLUMNS)].to_numpy(float)
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [
            scaled_features[channels_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)

    assert np.all(np.diff(centroids[:, 0]) > 0)
    assert np.allclose(
        channels_pdf.distance, distances[channels_pdf.index, channels_pdf.segment]
    )
    assert (distances.argmin(axis=1) == channels_pdf.segment).mean() >= 0.95
    assert (channels_pdf.distance**2).sum() <= 0.5 * (scaled_features**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_feature_vectors_get_separate_segments(spark, distinct):
    subscribers = [0] * 300 + list(range(distinct))
    valid_rows = [
        {"channel_id": str(n), "subscribers": s, "views": 7, "total_videos": 0}
        for n, s in enumerate(subscribers)
    ]
    invalid_rows = [
        {"channel_id": "null"},
        {"channel_id": "negative", "subscribers": -1, "views": 1, "total_videos": 1},
    ]
    segments_df = segments.segment_channels(
        samples.make_df(spark, schemas.CHANNELS.schema, valid_rows + invalid_rows)
    )
    assert_same_rows(
        segments_df, [(str(n), segment, 0.0) for n, segment in enumerate(subscribers)]
    )


@pytest.mark.parametrize("count", [1, 2])
def test_fewer_channels_than_segments(spark, count):
    rows = [
        {"channel_id": str(n), "subscribers": n, "views": n, "total_videos": n}
        for n in range(count)
    ]
    segments_df = segments.segment_channels(
        samples.make_df(spark, schemas.CHANNELS.schema, rows)
    )
    assert_same_rows(segments_df, [(str(n), n, 0.0) for n in range(count)])


def test_single_channel_can_have_multiple_topics(spark):
    titles = ["bread oven", "guitar chord", "garden seed"]
    videos = [
        {"video_id": str(n), "playlist_id": "UUa", "video_name": title}
        for n, title in enumerate(titles * 4)
    ]
    topics_df = topics.assign_video_topics(
        samples.make_df(spark, schemas.VIDEOS.schema, videos)
    )
    for video_id, _, _, top_words in collect_rows(topics_df):
        assert set(top_words.split()[:2]) == set(
            videos[int(video_id)]["video_name"].split()
        )


def test_recovers_synthetic_topics_and_excludes_filler_from_top_words(spark):
    rng = random.Random(2)
    filler_words = [f"filler{n}" for n in range(15)]
    words_by_topic = {
        topic_name: [f"{topic_name}{n}" for n in range(20)]
        for topic_name in ("bread", "гитара", "garden")
    }

    def make_video(video_id: str, playlist_id: str | None, topic_name: str) -> dict:
        title, description = (
            " ".join(rng.choices(vocabulary, k=6))
            for vocabulary in (words_by_topic[topic_name], filler_words)
        )
        return {
            "video_id": video_id,
            "playlist_id": playlist_id,
            "video_name": title,
            "video_description": description,
        }

    videos = [
        make_video(f"{topic_name} {p} {n}", f"{topic_name}{p}", topic_name)
        for topic_name in words_by_topic
        for p in range(12)
        for n in range(9)
    ]
    videos += [
        make_video("bread elsewhere", "garden0", "bread"),
        make_video("bread alone", None, "bread"),
    ]
    videos += [
        {"video_id": "garden untitled", "playlist_id": "garden1"},
        {"video_id": "nothing"},
    ]
    assignments = collect_rows(
        topics.assign_video_topics(
            samples.make_df(spark, schemas.VIDEOS.schema, videos), max_topics=5
        )
    )

    assert (
        len(assignments) == len(videos) and ("nothing", None, None, None) in assignments
    )
    assert {topic for _, topic, _, _ in assignments} == {0, 1, 2, None}
    for video_id, _, topic_share, top_words in assignments:
        if video_id != "nothing":
            assert 0.5 < topic_share <= 1 and set(top_words.split()) <= set(
                words_by_topic[video_id.split()[0]]
            )


def test_every_video_with_text_gets_a_topic_regardless_of_vocabulary_size(spark):
    videos_df = spark.range(31_000).selectExpr(
        "string(id) AS video_id",
        "string(id) AS playlist_id",
        "'w' || id AS video_name",
        "'' AS video_description",
    )
    assert (
        topics.assign_video_topics(videos_df, max_topics=3)
        .where("topic IS NOT NULL")
        .count()
        == 31_000
    )


def test_clustering_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    partition_sizes = []
    original_fit = topics.fit_k_means

    def capture_partition_sizes(vectors, *args, **kwargs):
        partition_sizes.extend(
            size
            for _, size in vectors.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(vectors, *args, **kwargs)

    monkeypatch.setattr(topics, "fit_k_means", capture_partition_sizes)
    monkeypatch.setattr(topics, "VECTORS_PER_TASK", 20)
    videos_df = spark.range(600).selectExpr(
        "string(id) AS video_id",
        "'UUa' AS playlist_id",
        "'w' || id % 3 AS video_name",
        "'' AS video_description",
    )
    assert_same_rows(
        topics.assign_video_topics(videos_df, max_topics=3).groupBy("topic").count(),
        [(n, 200) for n in range(3)],
    )
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 40


def test_fit_logs_non_convergence_at_max_iterations(spark, small_folder, caplog):
    segments.segment_channels(Dataset(spark, small_folder).channels, max_iterations=1)
    assert "has not settled" in caplog.text
