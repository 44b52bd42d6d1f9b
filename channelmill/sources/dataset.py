"""Access to a data directory's landing, lake and warehouse tables by their standard names."""

from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from channelmill import schemas
from channelmill.sources.filesystem import Location
from channelmill.sources.folders import StagedFolder
from channelmill.sources.table import Table

LAKE_NAME = "lake_documents"


class Responses(NamedTuple):
    """Landed API responses, with one DataFrame per response kind."""

    channel: DataFrame
    playlist: DataFrame
    video: DataFrame
    comment: DataFrame

    def since(self, harvest_id: int | None) -> "Responses":
        """Return responses from ``harvest_id`` onward, or all if None. Predicate pushdown skips older files."""
        if harvest_id is None:
            return self
        return Responses(*(df.filter(df["harvest_id"] >= harvest_id) for df in self))


class StoredTables(NamedTuple):
    """DataFrames for the four warehouse tables, independent of the storage backend."""

    channels: DataFrame
    playlists: DataFrame
    videos: DataFrame
    comments: DataFrame


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of a table in ``data_dir``, either job output or a Parquet extract, or None if missing."""
    paths = [
        f"{data_dir}/{entry}"
        for entry in (name, f"{name}.parquet", f"stored_{name}.parquet")
    ]
    # An interrupted swap leaves the table missing until opening it triggers recovery.
    recovered_paths = (path for path in paths if StagedFolder(spark, path).version)
    return next(
        (
            path
            for path in chain(paths, recovered_paths)
            if Location(spark, path).exists()
        ),
        None,
    )


class Dataset:
    """Reads a data directory's tables with their declared schemas. A missing table raises ``FileNotFoundError``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    def table(self, name: str, schema: StructType) -> Table:
        path = find_table(self.spark, self.folder, name)
        if path is None:
            raise FileNotFoundError(f"There is no table {name} in {self.folder}.")
        return Table(self.spark, path, schema)

    def responses_of(self, kind: str) -> DataFrame:
        return self.table(f"{kind}_responses", schemas.RESPONSE).read()

    @cached_property
    def responses(self) -> Responses:
        return Responses(*map(self.responses_of, schemas.RESPONSE_KINDS))

    @cached_property
    def lake_table(self) -> Table:
        return self.table(LAKE_NAME, schemas.LAKE)

    @cached_property
    def lake(self) -> DataFrame:
        return self.lake_table.read()

    @cached_property
    def lake_outline(self) -> DataFrame:
        """Lake documents with each comment struct pruned to its id field."""
        return self.table(LAKE_NAME, schemas.LAKE_PRUNED).read()

    @cached_property
    def channels(self) -> DataFrame:
        return self.table("channels", schemas.CHANNELS.schema).read()

    @cached_property
    def playlists(self) -> DataFrame:
        return self.table("playlists", schemas.PLAYLISTS.schema).read()

    @cached_property
    def videos(self) -> DataFrame:
        return self.table("videos", schemas.VIDEOS.schema).read()

    @cached_property
    def comments(self) -> DataFrame:
        return self.table("comments", schemas.COMMENTS.schema).read()

    @cached_property
    def stored(self) -> StoredTables:
        return StoredTables(self.channels, self.playlists, self.videos, self.comments)

    @cached_property
    def document_export(self) -> Table:
        return self.table("document_export", schemas.DOCUMENT_EXPORT)

    @cached_property
    def comment_labels(self) -> DataFrame:
        return self.table("comment_labels", schemas.COMMENT_LABELS).read()
