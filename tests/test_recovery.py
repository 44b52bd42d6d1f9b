"""Tests that jobs recover from losing shuffle output mid-run, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from channelmill.analytics import queries as analytics
from channelmill.analytics import sql as analytics_sql
from channelmill.graph import queries as graph
from channelmill.graph import sql as graph_sql
from tests.comparing import assert_matches_sql


@contextmanager
def losing_shuffle_output(spark, first_pause: float):
    """Repeatedly unregister all shuffle output, forcing Spark to recompute completed stages."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    host = spark.sparkContext._jsc.sc().env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        # Back off exponentially so that every stage eventually completes, even on a slow machine.
        delay = first_pause
        while not stop_event.wait(delay):
            tracker.removeOutputsOnHost(host)
            delay *= 1.2

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            analytics.upload_cadence, analytics_sql.UPLOAD_CADENCE, id="sliced groups"
        ),
        pytest.param(graph.comment_rings, graph_sql.COMMENT_RINGS, id="iterations"),
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, odd_folder, many_partitions, query, sql
):
    with losing_shuffle_output(spark, first_pause=0.5):
        assert_matches_sql(query(spark, odd_folder), sql, odd_folder)
