"""JDBC access to warehouse tables in a relational database."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from channelmill import schemas
from channelmill.schemas import TableSpec
from channelmill.sources.dataset import StoredTables

SETTINGS_PREFIX = "spark.channelmill.jdbc."
MAX_CONNECTIONS = 8

_PLAIN_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_SQLSTATE_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class Dialect:
    """A database's column types and identifier casing. The types compare ids exactly and avoid truncating text."""

    id_type: str
    text_type: str
    unique_id: str = "PRIMARY KEY ({key})"
    stored_name: Callable[[str], str] = str.lower


DIALECTS = {
    # Derby ignores trailing spaces in string comparisons, so the primary key includes the id's length.
    "derby": Dialect(
        "VARCHAR(4000)",
        "CLOB",
        "id_length GENERATED ALWAYS AS (LENGTH({key})), PRIMARY KEY ({key}, id_length)",
        stored_name=str.upper,
    ),
    "mysql": Dialect(
        "VARCHAR(768) COLLATE utf8mb4_0900_bin", "LONGTEXT COLLATE utf8mb4_0900_bin"
    ),
    "postgresql": Dialect('TEXT COLLATE "C"', 'TEXT COLLATE "C"'),
}


def create_table_sql(spec: TableSpec, dialect: Dialect) -> str:
    """Build the ``CREATE TABLE`` statement for a warehouse table, with BIGINT counters and a primary key."""
    column_defs = [f"{spec.key} {dialect.id_type} NOT NULL"]
    for field in spec.schema[1:]:
        column_defs.append(
            f"{field.name} {'BIGINT' if field.dataType == schemas.LONG else dialect.text_type}"
        )
    return f"CREATE TABLE {spec.name} ({', '.join(column_defs)}, {dialect.unique_id.format(key=spec.key)})"


class Database:
    """A JDBC client that reads or writes each table over up to ``max_connections`` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = MAX_CONNECTIONS,
    ):
        dialect_name = url.split(":")[1]
        if dialect_name not in DIALECTS:
            raise ValueError(
                f"No column types are known for {dialect_name}; choose from {sorted(DIALECTS)}."
            )
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = max_connections
        self.dialect = DIALECTS[dialect_name]

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Create a client from ``spark.channelmill.jdbc.{url,user,password,connections}``; None if no URL is set."""
        url = spark.conf.get(f"{SETTINGS_PREFIX}url", None)
        if not url:
            return None
        credentials = {
            key: spark.conf.get(SETTINGS_PREFIX + key, None)
            for key in ("user", "password")
        }
        max_connections = int(
            spark.conf.get(f"{SETTINGS_PREFIX}connections", str(MAX_CONNECTIONS))
        )
        return cls(
            spark,
            url,
            {key: value for key, value in credentials.items() if value is not None},
            max_connections,
        )

    def create(self, spec: TableSpec) -> None:
        """Create the table if it does not exist. Spark's JDBC writer cannot declare a primary key."""
        with closing(self._connect(self.url)) as connection:
            table_identifier = (
                connection.getCatalog(),
                connection.getSchema(),
                self.dialect.stored_name(spec.name),
            )
            with closing(
                connection.getMetaData().getTables(*table_identifier, None)
            ) as matching_tables:
                if matching_tables.next():
                    return
            with closing(connection.createStatement()) as statement:
                statement.executeUpdate(create_table_sql(spec, self.dialect))

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert rows in batches. Each connection writes one key range in a single transaction."""
        partitioned_df = df.select(*spec.columns).repartitionByRange(
            self.connections, spec.key
        )
        output_df = partitioned_df.sortWithinPartitions(spec.key).toDF(
            *map(self.dialect.stored_name, spec.columns)
        )
        output_df.write.option("batchsize", 5_000).jdbc(
            self.url, spec.name, "append", self.properties
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table in parallel, partitioned by key range."""
        df = self.spark.read.jdbc(
            self.url,
            spec.name,
            predicates=self._id_ranges(spec),
            properties=self.properties,
        )
        return df.toDF(*(column.lower() for column in df.columns)).select(*spec.columns)

    def read_all(self) -> StoredTables:
        return StoredTables(*map(self.read, schemas.WAREHOUSE_TABLES))

    def _id_ranges(self, spec: TableSpec) -> list[str]:
        """Build predicates that split a table into balanced key ranges. The database selects and sorts the bounds."""
        key = spec.key
        (row_count,) = self._column(f"SELECT COUNT(*) FROM {spec.name}")
        stride = int(row_count) // self.connections + 1
        ordered_sql = f"SELECT {key} FROM {spec.name} ORDER BY {key}"
        numbered_sql = (
            f"SELECT {key}, ROW_NUMBER() OVER () AS n FROM ({ordered_sql}) AS ordered"
        )
        ids = self._column(
            f"SELECT {key} FROM ({numbered_sql}) AS numbered WHERE MOD(n, {stride}) = 0 ORDER BY {key}"
        )
        # Any id is a valid partition bound, so use only those that need no SQL escaping.
        bounds = list(filter(_PLAIN_ID_PATTERN.fullmatch, ids))
        lower_predicates = ["1 = 1", *(f"{key} >= '{bound}'" for bound in bounds)]
        upper_predicates = [*(f"{key} < '{bound}'" for bound in bounds), "1 = 1"]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]

    def _column(self, query: str) -> list[str]:
        with closing(self._connect(self.url)) as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            values = []
            while result_set.next():
                values.append(result_set.getString(1))
            return values

    def _connect(self, url: str) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(url, properties)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit.

    The database is visible only to the process that created it, so it is intended for dry runs in local mode.
    """
    if not spark.sparkContext._jsc.sc().isLocal():
        raise RuntimeError(
            f"Executors cannot reach an in-memory database. Set {SETTINGS_PREFIX}url."
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    database = Database(spark, f"jdbc:derby:memory:warehouse_{uuid.uuid4().hex}")
    database._connect(f"{database.url};create=true").close()
    try:
        yield database
    finally:
        try:
            database._connect(f"{database.url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise
