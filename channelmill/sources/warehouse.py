"""The warehouse: four tables with unique ids, and a quarantine table for rows rejected during a load."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from channelmill import schemas
from channelmill.schemas import TableSpec
from channelmill.session import run_concurrently
from channelmill.sources.dataset import Dataset, StoredTables, find_table
from channelmill.sources.filesystem import Location
from channelmill.sources.scratch import new_scratch_path
from channelmill.sources.table import Table


class Warehouse:
    """The warehouse tables under one location. A missing table is treated as empty."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, spec: TableSpec) -> Table:
        """Open a table."""
        path = (
            find_table(self.spark, self.location, spec.name)
            or f"{self.location}/{spec.name}"
        )
        return Table(self.spark, path, spec.schema)

    def quarantine(self) -> Table:
        return Table(self.spark, f"{self.location}/quarantine", schemas.QUARANTINE)

    def migrated_harvests(self) -> Table:
        """Open the table of harvests whose documents have been loaded into all four tables."""
        return Table(
            self.spark, f"{self.location}/migrated_harvests", schemas.MIGRATED_HARVESTS
        )

    def erased_comments(self) -> Table:
        """Open the table of comment ids removed by author erasure."""
        return Table(
            self.spark, f"{self.location}/erased_comments", schemas.ERASED_COMMENTS
        )

    def read(self) -> StoredTables:
        return StoredTables(
            *(self.table(spec).read() for spec in schemas.WAREHOUSE_TABLES)
        )

    def create(self) -> None:
        """Create missing tables. If there are any, clear the migrated harvests so the tables get backfilled."""
        missing = [
            table
            for table in map(self.table, schemas.WAREHOUSE_TABLES)
            if not table.exists
        ]
        if missing and (migrated := self.migrated_harvests()).exists:
            migrated.replace(migrated.read().limit(0))
        run_concurrently(self.spark, *(table.create for table in missing))

    def register(self, database: str) -> None:
        """Register the tables for SQL queries, e.g. as ``videos`` and as ``<database>.videos``.

        These are views over the table directories. Spark lists the files again for every query, so
        later loads are visible without a refresh.
        """
        self.create()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :place",
            args={"place": Location(self.spark, f"{self.location}/_catalog").uri},
        )
        for spec in schemas.WAREHOUSE_TABLES:
            view = f"{_quote_identifier(database)}.{spec.name}"
            query = f"SELECT {', '.join(spec.columns)} FROM parquet.{_quote_identifier(self.table(spec).path)}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {spec.name} AS SELECT * FROM {view}"
            )


def read_catalog_tables(
    spark: SparkSession, database: str | None = None
) -> StoredTables:
    """Read the four tables from the catalog, by unqualified name or from the given database."""
    prefix = f"{_quote_identifier(database)}." if database else ""
    return StoredTables(
        *(spark.table(prefix + spec.name) for spec in schemas.WAREHOUSE_TABLES)
    )


def create_sandbox_warehouse(
    dataset: Dataset, specs: Sequence[TableSpec] = schemas.WAREHOUSE_TABLES
) -> Warehouse:
    """Copy a dataset's tables to the shared scratch directory, so a job can run without modifying the originals."""
    location = new_scratch_path(dataset.spark, "warehouse")
    copy_tasks = (
        partial(
            dataset.table(spec.name, spec.schema).copy_to, f"{location}/{spec.name}"
        )
        for spec in specs
    )
    run_concurrently(dataset.spark, *copy_tasks)
    return Warehouse(dataset.spark, location)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
