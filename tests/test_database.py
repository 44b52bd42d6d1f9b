"""Tests for publishing over JDBC, using the in-memory database bundled with Spark."""

import pytest
from py4j.protocol import Py4JJavaError

from channelmill import schemas
from channelmill.sources.database import (
    DIALECTS,
    Database,
    create_table_sql,
    embedded_database,
)
from channelmill.sources.dataset import Dataset


@pytest.fixture
def database(spark):
    with embedded_database(spark) as empty_database:
        yield empty_database


def test_insert_rejects_duplicate_primary_key(spark, database, odd_folder):
    playlists = Dataset(spark, odd_folder).playlists
    database.create(schemas.PLAYLISTS)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.insert(schemas.PLAYLISTS, playlists.union(playlists))


def test_reads_jdbc_config_from_session_settings(spark, configure):
    assert Database.from_settings(spark) is None
    # The URL and user are placeholders; no connection is opened.
    url = "jdbc:postgresql://database.example/videos"
    configure(
        {"spark.channelmill.jdbc.url": url, "spark.channelmill.jdbc.user": "loader"}
    )
    database = Database.from_settings(spark)
    assert (database.url, database.properties, database.dialect) == (
        url,
        {"user": "loader"},
        DIALECTS["postgresql"],
    )


@pytest.mark.parametrize("product", DIALECTS)
def test_ddl_declares_primary_key_and_bigint_counters(product):
    statement = create_table_sql(schemas.VIDEOS, DIALECTS[product])
    assert "PRIMARY KEY (video_id" in statement and "view_count BIGINT" in statement
