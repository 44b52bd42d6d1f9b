"""Deduplicate raw API responses by selecting the earliest valid attempt for each call."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmill.functions.json_text import with_parsed_json

REQUEST_KEY_COLUMNS = ("harvest_id", "request_key")
CALL_KEY_COLUMNS = (*REQUEST_KEY_COLUMNS, "page_no")


def parse_valid_responses(responses: DataFrame, body: StructType) -> DataFrame:
    """Parse successful responses, keeping those whose body is a single JSON object with an ``items`` array.

    The parsed ``items`` and ``nextPageToken`` fields replace the raw body.
    """
    # Spark infers these null filters, but only on some branches of a query plan. Making them explicit
    # keeps the branches identical, so they can reuse one parse and one shuffle.
    successful_responses = responses.filter(
        "error IS NULL AND harvest_id IS NOT NULL AND request_key IS NOT NULL"
    )
    pages = with_parsed_json(
        successful_responses, "body", body, allow_mistyped=True
    ).select(*CALL_KEY_COLUMNS, "fetched_at", "parsed.*")
    return pages.filter(F.col("items").isNotNull())


def answers(
    responses: DataFrame,
    body: StructType,
    key_columns: Sequence[str] = CALL_KEY_COLUMNS,
    **values: Column
) -> DataFrame:
    """Return one row per successful API call, with ``values`` taken from its earliest valid response.

    Values are computed before the shuffle to avoid shuffling raw bodies. After ``filter_first_pages``,
    ``REQUEST_KEY_COLUMNS`` is sufficient as ``key_columns``, which lets a join on that key reuse the shuffle.
    """
    valid_responses = parse_valid_responses(responses, body).withColumns(values)
    earliest_values = (F.min_by(name, "fetched_at").alias(name) for name in values)
    return valid_responses.groupBy(*key_columns).agg(
        F.min("fetched_at").alias("answered_at"), *earliest_values
    )


def filter_first_pages(responses: DataFrame) -> DataFrame:
    """Keep only the responses for page 0."""
    return responses.filter(F.col("page_no") == 0)


def first_item() -> Column:
    """Return the first item of a parsed page, or null if the page has no items."""
    return F.get("items", 0)
