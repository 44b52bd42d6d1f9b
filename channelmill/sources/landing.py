"""Parse the fetcher's JSON Lines files in the landing zone, which has one directory per response kind."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.functions.expressions import all_not_null
from channelmill.functions.json_text import with_parsed_json

CORRUPT_LINES_SCHEMA = schemas.make_struct(
    kind=schemas.TEXT, file_name=schemas.TEXT, line=schemas.TEXT
)

_REQUIRED_FIELDS = ("harvest_id", "request_key", "page_no", "fetched_at")


def select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` of a text source with its ``file_name``."""
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
    return lines_df.filter(F.trim("line") != "")


def parse_envelopes(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into response envelope columns and flag corrupt records in ``damaged``.

    A line is corrupt if it is not a single valid envelope or lacks a field required to identify the attempt.
    """
    envelopes_df = with_parsed_json(lines_df, "line", schemas.RESPONSE).select(
        *lines_df.columns, "parsed.*"
    )
    return envelopes_df.withColumn(
        "damaged", ~all_not_null(map(F.col, _REQUIRED_FIELDS))
    )
