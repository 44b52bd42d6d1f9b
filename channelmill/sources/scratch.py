"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet. That cuts the lineage and outlives any executor, as a checkpoint does.
Later steps also read only the columns they need, and Spark plans joins from the real file sizes.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from channelmill.sources.filesystem import TempFolder

_active_scratch: ContextVar["Scratch | None"] = ContextVar("collector", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="channelmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_read(
    spark: SparkSession, rows: DataFrame, path: str, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly write ``rows`` to Parquet with the given writer options and read them back.

    The files are retained because the result may be read at any later time, unless the caller
    has activated a ``Scratch`` to clean them up. See ``keeps_result_only``.
    """
    if scratch := _active_scratch.get():
        return scratch.materialize(rows, **options)
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_scratch_path(spark, "step"), **options)


class Scratch:
    """A context manager that deletes its intermediate results on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TempFolder(spark, get_checkpoint_folder(spark), "scratch")
        self._steps: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` with the given writer options. The result is readable until the context exits."""
        step_dir = TempFolder(self._spark, self._folder.path, "step")
        materialized_df = _write_and_read(self._spark, rows, step_dir.path, **options)
        self._steps[materialized_df] = step_dir
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete results of ``materialize`` before the context exits. They must no longer be in use."""
        for df in dfs:
            self._steps.pop(df).remove()

    def measure(self, rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and compute aggregate metrics in the same pass."""
        metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        observation = Observation()
        materialized_df = self.materialize(rows.observe(observation, *metric_exprs))
        return materialized_df, observation.get

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Temporarily route module-level ``materialize`` calls to this instance so that it cleans up their files."""
        token = _active_scratch.set(self)
        try:
            yield
        finally:
            _active_scratch.reset(token)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``materialize`` results on exit. Use when the block writes its output to tables."""
    with Scratch(spark) as scratch, scratch.collecting():
        yield


def keeps_result_only(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function taking a session or DataFrame to materialize its result and delete its intermediates."""

    @wraps(query)
    def wrapper(spark_or_df: SparkSession | DataFrame, *args, **options) -> DataFrame:
        with Scratch(
            spark_or_df
            if isinstance(spark_or_df, SparkSession)
            else spark_or_df.sparkSession
        ) as scratch:
            with scratch.collecting():
                result_df = query(spark_or_df, *args, **options)
            return materialize(result_df)

    return wrapper
