"""Tests for read visibility and cleanup safety of tables, report folders and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.analytics import queries as analytics
from channelmill.sources.filesystem import Location
from channelmill.sources.folders import ConcurrentWriteError
from channelmill.sources.scratch import Scratch, get_checkpoint_folder
from channelmill.sources.table import Partitioning, Table, open_existing_table
from tests.comparing import assert_same_rows, get_final_plan
from tests.samples import table, write_file

SCHEMA = schemas.make_struct(key=schemas.INT, value=schemas.TEXT)
SPARK_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture
def rows(spark):
    return lambda *pairs: table(spark, "key int, value string", list(pairs))


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "a table"), SCHEMA)


def test_missing_table_reads_as_empty_unless_required(spark, reopen, tmp_path):
    assert reopen().read().schema == SCHEMA
    assert reopen().read().isEmpty()
    with pytest.raises(FileNotFoundError):
        open_existing_table(spark, str(tmp_path / "mistyped"), SCHEMA)


def test_rows_are_not_visible_before_commit(reopen, rows):
    writer = reopen()
    writer.append(rows((1, "a")))
    batch = writer.prepare(rows((2, "b")))
    assert_same_rows(reopen().read(), [(1, "a")])
    writer.commit(batch)
    assert_same_rows(reopen().read(), [(1, "a"), (2, "b")])


def test_failed_write_preserves_existing_rows(spark, reopen, rows):
    reopen().append(rows((1, "a")))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "int(id) key", "if(id = 7, raise_error('stop'), 'x') value"
    )
    with pytest.raises(SPARK_ERRORS):
        reopen().replace(failing_df)
    assert_same_rows(reopen().read(), [(1, "a")])


def test_replace_retires_old_files_and_stale_reads_fail(spark, reopen, rows):
    reopen().append(rows((1, "a")))
    original_df = reopen().read()
    reopen().replace(original_df.withColumn("value", F.upper("value")))
    assert_same_rows(reopen().read(), [(1, "A")])
    assert_same_rows(spark.read.parquet(*reopen().retired_paths()), [(1, "a")])
    with pytest.raises(SPARK_ERRORS):
        original_df.collect()


def test_table_is_readable_as_plain_parquet_with_only_schema_columns(
    spark, reopen, rows
):
    reopen().append(rows((1, "a")).withColumn("note", F.lit("left out")))
    reopen().prepare(rows((9, "never committed")))
    reopen().append(rows((2, "b")))
    assert_same_rows(spark.read.parquet(reopen().path), [(1, "a"), (2, "b")])


@pytest.mark.parametrize(
    "change, expected", [("append", [1, 2, 3]), ("replace", [2, 3])]
)
def test_next_reader_completes_commit_interrupted_between_renames(
    reopen, rows, monkeypatch, change, expected
):
    reopen().append(rows((1, "a")))
    original_move_to = Location.move_to

    def move_then_interrupt(location: Location, path: str) -> None:
        original_move_to(location, path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_then_interrupt)
        getattr(reopen(), change)(rows((2, "a"), (3, "a")).repartitionByRange(2, "key"))
    assert_same_rows(reopen().read(), [(key, "a") for key in expected])


def test_second_concurrent_writer_is_rejected(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(rows((1, "a")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rows((1, "b")))
    assert_same_rows(reopen().read(), [(1, "a")])


def test_empty_append_does_not_create_version(reopen, rows):
    assert reopen().append(rows()).isEmpty()
    assert reopen().version == 0


@pytest.mark.parametrize("file", ["plain.parquet", "plain.parquet/part-0.parquet"])
def test_plain_parquet_supports_append_and_copy(spark, tmp_path, rows, file):
    write_file(tmp_path / file, SCHEMA, [{"key": 1, "value": "a"}])
    path = str(tmp_path / "plain.parquet")
    copy = Table(spark, path, SCHEMA).copy_to(str(tmp_path / "copy"))
    copy.append(rows((2, "copy")))
    Table(spark, path, SCHEMA).append(rows((2, "original")))
    assert_same_rows(Table(spark, path).read(), [(1, "a"), (2, "original")])
    assert_same_rows(Table(spark, copy.path).read(), [(1, "a"), (2, "copy")])


def test_upserts_apply_in_order_and_survive_compaction(reopen, rows):
    reopen().append(rows((1, "old"), (2, "old"), (3, "old")))
    reopen().create(Partitioning("bucket", "key % 2", ["key"]))
    reopen().upsert(rows((1, "new")), outdated=rows((2, None)))
    reopen().upsert(rows((4, "new")))
    reopen().upsert(rows((4, "newer")))
    assert_same_rows(reopen().read(), [(1, "new"), (3, "old"), (4, "newer")])
    reopen().append(rows((2, "back")))
    reopen().compact()
    assert reopen().takes_upserts
    assert_same_rows(
        reopen().read(), [(1, "new"), (2, "back"), (3, "old"), (4, "newer")]
    )


def test_upserts_rewrite_only_affected_partitions_without_read_amplification(
    reopen, rows
):
    reopen().replace(
        rows((1, "kept"), (2, "0")), Partitioning("bucket", "key % 2", ["key"])
    )
    before = set(reopen().read().inputFiles())
    for i in range(5):
        reopen().upsert(rows((2, str(i))))
    after = set(reopen().read().inputFiles())
    assert (len(after), len(before & after)) == (
        2,
        1,
    ) and "Exchange" not in get_final_plan(reopen().read())


def test_corrupt_file_raises_even_with_ignore_corrupt_files_enabled(
    configure, reopen, tmp_path
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    (tmp_path / "a table").mkdir()
    (tmp_path / "a table" / "part-0.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    with pytest.raises(SPARK_ERRORS):
        reopen().read().count()


def test_query_leaves_only_its_result_in_checkpoint_folder(spark, odd_folder):
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    before = set(checkpoint_dir.iterdir())
    assert not analytics.comment_latency(spark, odd_folder).isEmpty()
    assert len(set(checkpoint_dir.iterdir()) - before) == 1


def test_scratch_removes_only_its_own_files(spark, rows):
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        materialized_df, metrics = scratch.measure(
            rows((1, "a"), (2, "b")), total=F.sum("key")
        )
        assert materialized_df.count() == 2 and metrics == {"total": 3}
        assert set(checkpoint_dir.iterdir()) > before
    assert set(checkpoint_dir.iterdir()) == before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
