"""Strict parsing of strings that must contain exactly one JSON object.

``from_json`` ignores content after the first value and may return partial results for truncated
input. To detect both, the input is wrapped in an envelope with a trailing sentinel that must also parse.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from channelmill.functions.expressions import with_pushdown_barrier
from channelmill.schemas import FLAG, TEXT, make_struct

# Spark's default JSON format would truncate timestamps to milliseconds.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# With this setting, variant parsing keeps the last value of a duplicate key.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The key is random so that input cannot spoof the envelope by closing it and opening another.
_SENTINEL_KEY = f"mark_{uuid.uuid4().hex}"


def _wrap_with_sentinel(json_column: str) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        json_column,
        F.lit(f',{{"{_SENTINEL_KEY}":true}}],"ended":true}}'),
    )


def with_parsed_json(
    df: DataFrame, json_column: str, schema: StructType, allow_mistyped: bool = False
) -> DataFrame:
    """Add a ``parsed`` struct column, which is null unless ``json_column`` is exactly one well-formed JSON object.

    A type mismatch also makes the struct null. With ``allow_mistyped``, these rare records fall
    back to slower variant parsing, which sets only the mismatched value to null.
    """
    array_type = ArrayType(StructType([*schema, *make_struct(**{_SENTINEL_KEY: FLAG})]))
    envelope_schema = make_struct(
        **{_SENTINEL_KEY: array_type}, ended=FLAG, unparsed=TEXT
    )
    values = F.when(
        F.col("_frame.unparsed").isNull() & F.col("_frame.ended"),
        F.col("_frame")[_SENTINEL_KEY],
    )
    if allow_mistyped:
        values = values.otherwise(
            F.try_variant_get(
                F.try_parse_json(_wrap_with_sentinel(json_column)),
                f"$.{_SENTINEL_KEY}",
                array_type.simpleString(),
            )
        )
    is_single_value = (F.size("_values") == 2) & F.get("_values", 1)[_SENTINEL_KEY]
    return (
        df.withColumn(
            "_frame",
            F.from_json(
                _wrap_with_sentinel(json_column), envelope_schema, _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn("_values", values)
        .withColumn(
            "parsed",
            with_pushdown_barrier(
                F.when(is_single_value, F.get("_values", 0).dropFields(_SENTINEL_KEY))
            ),
        )
        .drop("_frame", "_values")
    )


def with_variant(df: DataFrame, json_column: str) -> DataFrame:
    """Add a ``parsed`` variant column, which is null unless ``json_column`` is exactly one well-formed JSON value."""
    values = F.try_variant_get(
        F.try_parse_json(_wrap_with_sentinel(json_column)),
        f"$.{_SENTINEL_KEY}",
        "array<variant>",
    )
    is_single_value = (F.size("_values") == 2) & F.try_variant_get(
        F.get("_values", 1), f"$.{_SENTINEL_KEY}", "boolean"
    )
    parsed = with_pushdown_barrier(F.when(is_single_value, F.get("_values", 0)))
    return df.withColumn("_values", values).withColumn("parsed", parsed).drop("_values")
