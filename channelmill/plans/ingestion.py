"""Ingest JSON Lines files from the landing zone into typed response tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmill import schemas
from channelmill.session import run_concurrently
from channelmill.sources.landing import CORRUPT_LINES_SCHEMA, parse_envelopes
from channelmill.sources.scratch import Scratch
from channelmill.sources.table import Table
from channelmill.streaming.files import AppendFn, process_new_lines

_RESPONSE_WITH_FILE_SCHEMA = StructType(
    [*schemas.RESPONSE, *schemas.make_struct(file_name=schemas.TEXT)]
)


def damaged_lines(spark: SparkSession, output: str) -> Table:
    """Open the corrupt-line quarantine under an ``ingest_landed_files`` output or a stream's checkpoint."""
    return Table(spark, f"{output}/damaged_lines", CORRUPT_LINES_SCHEMA)


def ingest_landed_files(spark: SparkSession, landing: str, output: str) -> None:
    """Parse ``<landing>/<kind>`` into the table ``<output>/<kind>_responses``, for all four kinds.

    Corrupt lines are quarantined in ``<output>/damaged_lines`` with their raw text and source file.
    Duplicate lines are kept because downstream steps ignore them. Each file is ingested once and
    skipped on later runs.
    """
    tables = {
        kind: Table(spark, f"{output}/{kind}_responses", _RESPONSE_WITH_FILE_SCHEMA)
        for kind in schemas.RESPONSE_KINDS
    }
    quarantine = damaged_lines(spark, output)
    run_concurrently(spark, *(table.create for table in (*tables.values(), quarantine)))

    def write_batch(lines: DataFrame, append: AppendFn) -> None:
        is_corrupt = F.col("damaged")
        with Scratch(spark) as scratch:
            parsed = scratch.materialize(
                parse_envelopes(lines).withColumn(
                    "line", F.when(is_corrupt, F.col("line"))
                )
            )
            table_filters = {
                table: ~is_corrupt & (F.col("kind") == kind)
                for kind, table in tables.items()
            }
            table_filters[quarantine] = is_corrupt
            run_concurrently(
                spark,
                *(
                    partial(append, table, parsed.filter(condition))
                    for table, condition in table_filters.items()
                ),
            )

    process_new_lines(
        spark, landing, schemas.RESPONSE_KINDS, f"{output}/_ingested", write_batch
    )
