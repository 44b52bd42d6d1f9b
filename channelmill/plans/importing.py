"""Import a document store's native export into the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from channelmill.operators.keyed import first_per_key
from channelmill.operators.ordered import SlicedGroups
from channelmill.session import session_settings
from channelmill.sources.scratch import Scratch
from channelmill.sources.store_export import parse_export, read_export_files
from channelmill.sources.table import Table, open_existing_table


def open_imported_objects_table(spark: SparkSession, lake: str) -> Table:
    """Open the lake's sidecar table that maps each imported object id to its ``harvest_id``."""
    return Table(spark, f"{lake.rstrip('/')}_object_ids", schemas.IMPORTED_OBJECTS)


def open_invalid_lines_table(spark: SparkSession, lake: str) -> Table:
    """Open the lake's sidecar table of distinct lines that failed to import, with their reasons."""
    return Table(spark, f"{lake.rstrip('/')}_unsound_lines", schemas.INVALID_LINES)


def _assign_harvest_ids(
    valid_rows: DataFrame, id_mapping: Table, lake_table: Table, scratch: Scratch
) -> None:
    used_ids = (
        lake_table.read()
        .select("harvest_id")
        .union(id_mapping.read().select("harvest_id"))
    )
    max_id = F.lit(used_ids.agg(F.max("harvest_id")).first()[0] or 0).cast("bigint")
    new_objects = (
        valid_rows.select("object_id", F.lit(0).alias("export"))
        .distinct()
        .join(id_mapping.read(), "object_id", "left_anti")
    )
    numbered = SlicedGroups.by_range(
        new_objects, ["export"], ["object_id"], scratch
    ).look_back({"earlier": F.lit(1)})
    id_mapping.append(numbered.withColumn("harvest_id", max_id + F.col("earlier") + 1))


def import_document_export(
    spark: SparkSession, export: str, lake: str, json_lines: bool = False
) -> DataFrame:
    """Append a document store's export to the lake in insertion order, deduplicated by object id.

    The export is a table of ``line_id`` and ``line`` or, with ``json_lines``, the raw files.
    New objects get harvest ids above the lake's current maximum, and the fetcher must not reuse
    them. The ids are persisted before the lake is written, so they are stable across reruns.
    Returns the appended documents.
    """
    if json_lines:
        lines = read_export_files(spark, export)
    else:
        lines = open_existing_table(spark, export, schemas.DOCUMENT_EXPORT).read()
    id_mapping = open_imported_objects_table(spark, lake)
    quarantine = open_invalid_lines_table(spark, lake)
    lake_table = Table(spark, lake, schemas.LAKE)
    lake_table.create()
    with Scratch(spark) as scratch:
        with session_settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
            parsed = scratch.materialize(parse_export(lines))
        quarantine.append(
            parsed.filter("reason IS NOT NULL")
            .select("line", "reason")
            .subtract(quarantine.read())
        )

        valid_rows = parsed.filter("reason IS NULL").drop("line", "reason")
        _assign_harvest_ids(valid_rows, id_mapping, lake_table, scratch)
        pending_ids = id_mapping.read().join(
            lake_table.read().select("harvest_id").distinct(), "harvest_id", "left_anti"
        )
        return lake_table.append(
            first_per_key(valid_rows, ["object_id"], ["line_id"]).join(
                pending_ids, "object_id"
            )
        )
