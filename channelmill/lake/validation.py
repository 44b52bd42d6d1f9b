"""Validate lake values against the limits of a narrow SQL schema (``INT``, ``VARCHAR(255)``, ``TEXT``)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill import schemas
from channelmill.functions.numbers import counter, is_invalid_counter
from channelmill.lake.snapshots import LAKE_ORDER, get_lake_order_columns, unnest
from channelmill.schemas import TableSpec

INT_MAX = 2**31 - 1
MAX_VARCHAR_CHARACTERS = 255
MAX_TEXT_BYTES = 65_535
TEXT_COLUMNS = ("description", "video_description", "comment_text")


def _violation_expr(spec: TableSpec, column: str) -> Column:
    value = F.col(column)
    if column in spec.counters:
        return F.when(is_invalid_counter(value), "not_a_number").when(
            counter(value) > INT_MAX, "over_int"
        )
    if spec.schema[column].dataType == schemas.LONG:
        return F.when(value > INT_MAX, "over_int")
    if column in TEXT_COLUMNS:
        return F.when(F.octet_length(value) > MAX_TEXT_BYTES, "too_long")
    too_long = F.when(F.length(value) > MAX_VARCHAR_CHARACTERS, "too_long")
    return (
        too_long.when(value.isNull(), "missing_id") if column == spec.key else too_long
    )


def _find_violations(
    snapshots: DataFrame, spec: TableSpec, fields: Mapping[str, str]
) -> DataFrame:
    id_columns = get_lake_order_columns(snapshots)
    checks = snapshots.select(
        *id_columns,
        *(_violation_expr(spec, name).alias(field) for name, field in fields.items()),
    )
    return checks.unpivot(id_columns, list(fields.values()), "field", "problem").dropna(
        subset=["problem"]
    )


def find_invalid_values(lake: DataFrame) -> DataFrame:
    """Return one row per invalid snapshot value, with its position, lake field and violation type.

    Duplicate documents are handled by deduplicating the small set of violations rather than the whole lake.
    """
    snapshots = unnest(lake)
    return (
        _find_violations(snapshots.comments, schemas.COMMENTS, schemas.COMMENT_FIELDS)
        .unionByName(
            _find_violations(snapshots.videos, schemas.VIDEOS, schemas.VIDEO_FIELDS),
            True,
        )
        .unionByName(
            _find_violations(
                snapshots.channels, schemas.CHANNELS, schemas.CHANNEL_FIELDS
            ),
            True,
        )
        .select(*LAKE_ORDER, "field", "problem")
        .distinct()
    )
