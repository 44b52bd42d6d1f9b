"""Build the lake from the response tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from channelmill import schemas
from channelmill.harvest.documents import nest_documents
from channelmill.harvest.linking import (
    get_accepted_harvests,
    get_all_rejects,
    link_responses,
)
from channelmill.harvest.paging import comment_pages
from channelmill.session import run_concurrently
from channelmill.sources.dataset import Dataset, Responses
from channelmill.sources.lake_json import import_documents
from channelmill.sources.scratch import Scratch
from channelmill.sources.table import Table


def parse_and_materialize(
    responses: Responses,
    scratch: Scratch,
    link_fn: Callable[[Responses], DataFrame] = link_responses,
    lookup_comments: Callable[[DataFrame], DataFrame] | None = None,
) -> list[DataFrame]:
    """Return the linked responses and comment pages, materialized so they are parsed only once.

    A custom ``link_fn`` can filter out harvests before materialization. If ``lookup_comments`` is
    given, only the comment responses it returns for the remaining linked rows are parsed.
    """
    if lookup_comments:
        linked = scratch.materialize(link_fn(responses))
        return [linked, scratch.materialize(comment_pages(lookup_comments(linked)))]
    return run_concurrently(
        responses.channel.sparkSession,
        lambda: scratch.materialize(link_fn(responses)),
        lambda: scratch.materialize(comment_pages(responses.comment)),
    )


def upsert_rejects(rejects: Table, linked: DataFrame, pages: DataFrame) -> None:
    """Replace the reject records for these harvests, since a retry may have fixed earlier failures."""
    unaffected_rejects = rejects.read().join(
        linked.select("harvest_id").distinct(), "harvest_id", "left_anti"
    )
    rejects.replace(unaffected_rejects.unionByName(get_all_rejects(linked, pages)))


def _filter_new_harvests(rows: DataFrame, lake: Table) -> DataFrame:
    return rows.join(
        lake.read().select("harvest_id").distinct(), "harvest_id", "left_anti"
    )


def build_lake(
    spark: SparkSession,
    responses: str,
    lake: str,
    rejects: str,
    since: int | None = None,
) -> DataFrame:
    """Append a document for each accepted harvest not yet in the lake, and record the rejects.

    ``responses`` is the directory of the four response tables. For incremental runs, set ``since`` to
    the oldest harvest that may still receive responses. Lake documents are immutable, so the reject
    records describing their missing data are retained too. Returns the appended documents.
    """
    lake_table = Table(spark, lake, schemas.LAKE)

    def link_new_harvests(raw_responses: Responses) -> DataFrame:
        return _filter_new_harvests(link_responses(raw_responses), lake_table)

    with Scratch(spark) as scratch:
        new_harvests, pages = parse_and_materialize(
            Dataset(spark, responses).responses.since(since), scratch, link_new_harvests
        )
        batch, _ = run_concurrently(
            spark,
            lambda: lake_table.prepare(
                nest_documents(get_accepted_harvests(new_harvests), pages)
            ),
            lambda: upsert_rejects(
                Table(spark, rejects, schemas.REJECTS), new_harvests, pages
            ),
        )
    # Commit the lake last, because harvests already in the lake are never revalidated.
    appended = lake_table.commit(batch)
    lake_table.create()
    return appended


def import_lake(spark: SparkSession, export: str, lake: str) -> DataFrame:
    """Append and return the documents from a JSON Lines export that are not yet in the lake."""
    lake_table = Table(spark, lake, schemas.LAKE)
    lake_table.create()
    exported = import_documents(spark, export).dropDuplicates(["harvest_id"])
    return lake_table.append(_filter_new_harvests(exported, lake_table))
