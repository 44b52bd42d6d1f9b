"""Command-line interface. Each job is a subcommand that takes its input and output paths as options."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from channelmill import schemas
from channelmill.plans import (
    end_to_end,
    importing,
    ingestion,
    lake_building,
    maintenance,
    migration,
    publishing,
)
from channelmill.reports.menu import REPORTS
from channelmill.session import start_session
from channelmill.sources.database import SETTINGS_PREFIX, Database
from channelmill.sources.dataset import Dataset, StoredTables
from channelmill.sources.lake_json import export_documents
from channelmill.sources.report_files import FORMATS
from channelmill.sources.scratch import temporary_results
from channelmill.sources.table import Table, open_existing_table, save_result
from channelmill.sources.warehouse import Warehouse
from channelmill.streaming import loads, monitors
from channelmill.streaming.files import StreamSettings

QUERY_PACKAGES = (
    "harvest",
    "lake",
    "warehouse",
    "reports",
    "analytics",
    "graph",
    "learning",
    "plans",
)


def _get_configured_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to the database's JDBC address.")
    return database


def publish_database(spark: SparkSession, warehouse: str) -> None:
    """Insert new warehouse rows into the database configured in the Spark session."""
    publishing.publish_to_database(
        Dataset(spark, warehouse).stored, _get_configured_database(spark)
    )


def lake_to_database_reports(
    spark: SparkSession, lake: str, output: str, numbers: list[int] | None = None
) -> None:
    """Migrate the lake to the database configured in the Spark session and publish reports from it."""
    publishing.lake_to_database_reports(
        spark, _get_configured_database(spark), lake, output, numbers
    )


def database_reports(
    spark: SparkSession, output: str, numbers: list[int] | None = None
) -> None:
    """Publish reports from the database configured in the Spark session."""
    publishing.publish_reports(spark, _get_configured_database(spark), output, numbers)


def register_warehouse(spark: SparkSession, warehouse: str, database: str) -> None:
    """Register the warehouse tables in the catalog as ``<database>.<table>``."""
    Warehouse(spark, warehouse).register(database)


def export_lake(spark: SparkSession, lake: str, export: str) -> None:
    """Export the lake documents to a new directory as JSON Lines."""
    export_documents(open_existing_table(spark, lake, schemas.LAKE).read(), export)


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact a table's small files into evenly sized files."""
    Table(spark, table).compact()


JOBS = {
    "ingest": ingestion.ingest_landed_files,
    "build-lake": lake_building.build_lake,
    "migrate": migration.migrate,
    "load-responses": migration.load_responses,
    "publish-reports": publishing.publish_reports,
    "harvest-to-reports": end_to_end.harvest_to_reports,
    "publish-database": publish_database,
    "lake-to-database-reports": lake_to_database_reports,
    "database-reports": database_reports,
    "register-warehouse": register_warehouse,
    "import-lake": lake_building.import_lake,
    "import-document-export": importing.import_document_export,
    "export-lake": export_lake,
    "compact-lake": maintenance.compact_lake,
    "compact-table": compact_table,
    "refresh-channels": maintenance.refresh_channels,
    "refresh-videos": maintenance.refresh_videos,
    "sync-comments": maintenance.sync_comments,
    "purge-videos": maintenance.purge_unavailable_videos,
    "erase-authors": maintenance.erase_authors,
    "stream-build-lake": loads.build_lake,
    "stream-migrate": loads.migrate_lake,
    "stream-new-comments": loads.new_comments,
    "stream-video-stats": monitors.latest_video_stats,
    "stream-call-health": monitors.call_health,
    "stream-link-videos": monitors.link_video_responses,
    "stream-top-commented": monitors.top_commented,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the ``queries`` modules whose first parameters are ``spark`` and ``folder``."""
    modules = (
        importlib.import_module(f"channelmill.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def run_query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None,
    parameters: list[tuple],
    rows: int,
) -> None:
    """Run a named query on a data directory and show the first rows or save the full result as a table."""
    result_df = discover_queries()[name](spark, data, **dict(parameters))
    if output:
        save_result(result_df, name, output)
    else:
        result_df.show(rows, truncate=60)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add options for required paths and streaming or report settings, based on the job's signature."""
    for name, parameter in inspect.signature(job).parameters.items():
        if (
            parameter.annotation in (str, str | StoredTables | Database)
            and parameter.default is parameter.empty
        ):
            subparser.add_argument(f"--{name}", required=True)
        elif parameter.annotation is StreamSettings:
            subparser.add_argument(
                "--checkpoint",
                required=True,
                help="where the stream saves its progress",
            )
            subparser.add_argument(
                "--interval", help="such as '1 minute'; without it, catch up and stop"
            )
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--partitions",
                type=int,
                help="of the stream's state; fixed by its first run",
            )
            subparser.add_argument(
                "--json-lines",
                action="store_true",
                help="responses land as JSON, not Parquet",
            )
        elif name == "numbers":
            report_numbers = [report.number for report in REPORTS]
            subparser.add_argument(
                "--numbers",
                type=int,
                nargs="+",
                choices=report_numbers,
                help="default: all",
            )
        elif parameter.annotation is int:
            option = "--" + name.replace("_", "-")
            subparser.add_argument(
                option, type=int, default=parameter.default, help="default: %(default)s"
            )
        elif name == "json_lines":
            subparser.add_argument(
                "--json-lines",
                action="store_true",
                help="read JSON Lines files, not a table",
            )
        elif name == "since":
            subparser.add_argument(
                "--since",
                type=int,
                metavar="HARVEST_ID",
                help="leave older responses unread",
            )
        elif name == "file_format":
            subparser.add_argument(
                "--file-format", choices=FORMATS, default=parameter.default
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="channelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)

    queries = discover_queries()
    subparser = subparsers.add_parser(
        "query",
        help=_get_docstring_summary(run_query),
        epilog="\n".join(
            f"{name:28} {_get_docstring_summary(query)}"
            for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=run_query)
    subparser.add_argument("name", choices=queries, metavar="name")
    subparser.add_argument("--data", required=True, help="the data folder")
    subparser.add_argument("--output", help="the table to write the result to")
    subparser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    subparser.add_argument(
        "--set",
        dest="parameters",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Streaming jobs process the available data and exit, or run until stopped if given an interval."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("channelmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    if "checkpoint" in options:
        settings = StreamSettings(
            **{field.name: options.pop(field.name) for field in fields(StreamSettings)}
        )
        job(spark, settings=settings, **options).awaitTermination()
    else:
        with temporary_results(spark):
            job(spark, **options)
