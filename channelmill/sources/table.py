"""Tables stored as plain Parquet directories with a declared schema. Readers never see an unfinished write."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from channelmill.sources.filesystem import Location, TempFolder
from channelmill.sources.folders import StagedFolder
from channelmill.sources.scratch import new_scratch_path

_METADATA_FILE = "_table.json"
# Override the session config: skipping a file would make existing ids look new.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
# By default Parquet checks the row group size every 100 to 10,000 rows, but rows with arrays can be megabytes each.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by a date or numeric SQL ``expression``, one directory per value. A ``key`` enables upserts."""

    name: str
    expression: str
    key: Sequence[str] = ()

    @property
    def column(self) -> Column:
        return F.expr(self.expression).alias(self.name)


@dataclass(frozen=True)
class StagedBatch:
    """Rows written to a staging directory and not yet visible to the table's readers."""

    folder: TempFolder
    size: int


class Table(StagedFolder):
    """A Parquet directory or file. A missing path is treated as an empty table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path)
        metadata_file = Location(spark, f"{self.path}/{_METADATA_FILE}")
        metadata = (
            json.loads(metadata_file.read_text()) if metadata_file.exists() else {}
        )
        if schema is None and not metadata:
            raise FileNotFoundError(
                f"{path} was not written as a table, so its schema must be given."
            )
        self.schema = schema or StructType.fromJson(metadata["schema"])
        self.partitioning = (
            Partitioning(**metadata["partitioning"])
            if metadata.get("partitioning")
            else None
        )

    @property
    def exists(self) -> bool:
        root = Location(self.spark, self.path)
        return bool(self.partitioning) or root.is_file() or root.has_visible_files()

    @property
    def takes_upserts(self) -> bool:
        """Whether the table supports upserts, meaning previously read rows may have changed."""
        return bool(self.partitioning and self.partitioning.key)

    def read(self) -> DataFrame:
        """Read the current rows. Using the result after an overwrite fails rather than mixing old and new data."""
        if self.exists:
            return self._reader(self.schema).parquet(
                self.path, recursiveFileLookup=True
            )
        return (
            self.spark.range(1)
            .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema))
            .limit(0)
        )

    def read_partitions(self) -> DataFrame:
        """Read a partitioned table with its partition column, so filters on that column prune partitions."""
        schema = (
            self.spark.createDataFrame([], self.schema)
            .select("*", self.partitioning.column)
            .schema
        )
        return self._reader(schema).parquet(self.path)

    def create(self, partitioning: Partitioning | None = None) -> None:
        """Ensure the table exists with its schema and the given partitioning, if any. Existing rows are preserved."""
        if not self.exists or (
            partitioning
            and partitioning.name != (self.partitioning and self.partitioning.name)
        ):
            self.replace(self.read(), partitioning)

    def copy_to(self, path: str) -> "Table":
        """Create an independent copy of the table at ``path``."""
        if Location(self.spark, path).exists():
            raise FileExistsError(f"{path} exists already.")
        copy = Table(self.spark, path, self.schema)
        copy.replace(self.read(), self.partitioning)
        return copy

    def prepare(self, df: DataFrame) -> StagedBatch:
        """Stage the table's columns from ``df`` without committing, so that multiple tables can commit in order."""
        staging_dir = self.stage()
        observation = Observation()
        partitions = [self.partitioning] if self.partitioning else []
        projected = df.select(
            *(df[f"`{name}`"] for name in self.schema.names),
            *(part.column for part in partitions),
        )
        has_arrays = any(isinstance(field.dataType, ArrayType) for field in self.schema)
        writer = projected.observe(
            observation, F.count("*").alias("rows")
        ).write.options(**_LARGE_ROW_WRITE_OPTIONS if has_arrays else {})
        writer.partitionBy(*(part.name for part in partitions)).parquet(
            staging_dir.path
        )
        return StagedBatch(staging_dir, observation.get["rows"])

    def commit(self, batch: StagedBatch) -> DataFrame:
        """Append a staged batch to the table and return its rows. An empty batch is discarded."""
        if not batch.size:
            batch.folder.remove()
            return self.read().limit(0)
        files = [f"{self.path}/{name}" for name in batch.folder.visible_files()]
        if Location(self.spark, self.path).is_file():
            self.read().write.parquet(batch.folder.path, "append")
            self._swap_in(batch)
        elif self.exists:
            self.add(batch.folder)
            self._describe(self.path)
        else:
            self._swap_in(batch)
        return self._reader(self.schema).parquet(*files)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self.commit(self.prepare(df))

    def replace(
        self, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the written rows."""
        self.partitioning = partitioning or self.partitioning
        self._swap_in(self.prepare(df))
        return self.read()

    def upsert(
        self,
        df: DataFrame,
        outdated: DataFrame | None = None,
        covers_rows: bool = False,
    ) -> None:
        """Upsert a materialized DataFrame by key. Only the affected partitions are read and rewritten.

        ``outdated`` identifies additional rows to delete, by their key and partition source columns.
        With ``covers_rows`` it must also cover every row of ``df``, which is then read once and need not be materialized.
        """
        partition_col = self.partitioning.name
        key_cols = list(self.partitioning.key)
        changed_keys = df.select(*key_cols, self.partitioning.column)
        if outdated is not None:
            outdated_keys = outdated.select(*key_cols, self.partitioning.column)
            changed_keys = (
                outdated_keys if covers_rows else changed_keys.union(outdated_keys)
            )
        affected_partitions = [
            value
            for (value,) in changed_keys.select(partition_col).distinct().collect()
        ]
        if affected_partitions:
            unchanged = (
                self.read_partitions()
                .filter(F.col(partition_col).isin(affected_partitions))
                .join(changed_keys, key_cols, "left_anti")
            )
            merged = unchanged.unionByName(
                df.select(*self.schema.names, self.partitioning.column)
            )
            self.swap(
                self.prepare(merged.hint("rebalance", partition_col)).folder,
                [f"{partition_col}={value}" for value in affected_partitions],
            )

    def compact(self) -> None:
        """Compact small files into evenly sized ones, range-partitioned by the first column."""
        df = self.read()
        self.replace(df.repartitionByRange(df.columns[0], F.xxhash64(*df.columns)))

    def _reader(self, schema: StructType) -> DataFrameReader:
        return self.spark.read.schema(schema).options(**_STRICT_READ_OPTIONS)

    def _describe(self, path: str) -> None:
        """Write the schema and partitioning to a directory's metadata file, unless it already exists."""
        partitioning = self.partitioning and asdict(self.partitioning)
        metadata = json.dumps(
            {"schema": self.schema.jsonValue(), "partitioning": partitioning}
        )
        Location(self.spark, f"{path}/{_METADATA_FILE}").publish_text(metadata)

    def _swap_in(self, batch: StagedBatch) -> None:
        self._describe(batch.folder.path)
        self.swap(batch.folder)


def open_existing_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Open a required input table. Raise if it is missing, so a mistyped path is not read as an empty table."""
    table = Table(spark, path, schema)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no table at {path}.")
    return table


def save_result(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a job's result as a table and read it back.

    Without a ``path``, the table is written to a new location in the shared scratch directory, labelled with ``name``.
    """
    spark = df.sparkSession
    return Table(
        spark, path or f"{new_scratch_path(spark, name)}/{name}", df.schema
    ).replace(df)
