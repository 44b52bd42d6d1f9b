"""Import and export lake documents as JSON Lines, the interchange format used by document stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmill import schemas
from channelmill.functions.json_text import JSON_TIMESTAMP_OPTIONS
from channelmill.functions.times import SECOND, from_micros


def to_json_lines(lake_df: DataFrame) -> DataFrame:
    """Serialize each document to JSON in a ``line`` column, preserving null fields."""
    document = F.struct(*schemas.LAKE.names)
    return lake_df.select(
        F.to_json(
            document, {"ignoreNullFields": "false", **JSON_TIMESTAMP_OPTIONS}
        ).alias("line")
    )


def export_documents(lake_df: DataFrame, output_dir: str) -> None:
    """Write the documents to a new directory as JSON Lines."""
    to_json_lines(lake_df).write.text(output_dir)


def import_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read an export using the lake schema, failing fast on malformed records.

    Document stores mix JSON numbers and strings in counter fields; both are read as strings.

    Documents native to a store have no harvest id or timestamp, only a 24-digit hex ``_id`` that starts
    with the insert time in epoch seconds and ends with a counter. Both values are then derived from it.
    Derived harvest ids are negative, so they sort before all ids assigned by the fetcher.
    """
    schema = StructType([*schemas.LAKE, *schemas.make_struct(_id=schemas.TEXT)])
    object_id = F.regexp_substr("_id", F.lit("[0-9a-f]{24}"))
    epoch_seconds, counter = (
        F.conv(F.substring(object_id, start, 8), 16, 10).cast("bigint")
        for start in (1, 17)
    )
    missing_id_error = F.raise_error(
        "A document has neither a harvest_id nor an object id."
    )
    derived_columns = {
        "harvest_id": F.coalesce(
            "harvest_id",
            (epoch_seconds - 2**32) * 2**31 + counter.bitwiseAND(2**31 - 1),
            missing_id_error,
        ),
        "harvested_at": F.coalesce("harvested_at", from_micros(epoch_seconds * SECOND)),
    }
    return (
        spark.read.schema(schema)
        .json(input_dir, mode="FAILFAST")
        .withColumns(derived_columns)
        .drop("_id")
    )
