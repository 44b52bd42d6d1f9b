"""Read and parse a document store's JSON Lines export, where documents have an object id instead of a harvest id.

The store writes integers as plain numbers or wrapped, as in ``{"$numberLong": "761"}``, even for fields
that are strings in the lake. A line is valid if it is an object with an object id and a channel, and every
lake field in it is either absent or of the expected type. Other fields are ignored.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from channelmill import schemas
from channelmill.functions.expressions import with_pushdown_barrier
from channelmill.functions.json_text import with_variant
from channelmill.functions.times import SECOND, from_micros

_CONTENT_SCHEMA = StructType([schemas.LAKE["channel"], schemas.LAKE["videos"]])
_OBJECT_ID_PATTERN = r"\A[0-9a-f]{24}\z"
_WRAPPED_NUMBER_PATTERN = r'\A\{"\$number(?:Int|Long)":"(-?[0-9]+)"\}\z'


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of the files under a directory, with a ``line_id`` that sorts by file name and position."""
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .select(line_id, "value")
        .toDF("line_id", "line")
    )


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variant_to_long(value: Column) -> Column:
    unwrapped = F.regexp_extract(F.to_json(value), _WRAPPED_NUMBER_PATTERN, 1).try_cast(
        "bigint"
    )
    return F.when(
        F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint")
    ).otherwise(unwrapped)


def _members(value: Column, schema: StructType) -> Column:
    """Return a single-element array holding the schema's fields as a struct of variants, or null for a non-object."""
    return F.array(
        value.try_cast(
            schemas.make_struct(**dict.fromkeys(schema.names, VariantType()))
        )
    )


def _cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to a lake field's type, returning null if it is absent or has an incompatible type."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast("array<variant>"),
            lambda element: _cast_variant(element, data_type.elementType),
        )
    if isinstance(data_type, StructType):

        def cast_struct(members: Column) -> Column:
            fields = (
                _cast_variant(members[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return F.when(members.isNotNull(), F.struct(*fields))

        return F.transform(_members(value, data_type), cast_struct)[0]
    return (
        _variant_to_long(value)
        if data_type == schemas.LONG
        else F.coalesce(
            _variant_to_string(value), _variant_to_long(value).cast("string")
        )
    )


def _conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check that a variant is present and ``_cast_variant`` can convert it without data loss."""
    if isinstance(data_type, ArrayType):
        return F.forall(
            value.try_cast("array<variant>"),
            lambda element: _conforms_to_type(element, data_type.elementType),
        ).eqNullSafe(True)
    if isinstance(data_type, StructType):

        def all_fields_conform(members: Column) -> Column:
            fields = ((members[field.name], field.dataType) for field in data_type)
            checks = (
                member.isNull()
                | F.is_variant_null(member)
                | _conforms_to_type(member, field_type)
                for member, field_type in fields
            )
            return reduce(and_, checks, members.isNotNull())

        return F.forall(_members(value, data_type), all_fields_conform)
    return _cast_variant(value, data_type).isNotNull()


def parse_export(lines: DataFrame) -> DataFrame:
    """Return each ``line_id`` with its ``object_id`` and document or, if invalid, its raw ``line`` and the ``reason``."""
    parsed = F.col("parsed")
    object_id = F.col("object_id")
    reason = (
        F.when(_members(parsed, _CONTENT_SCHEMA)[0].isNull(), "not_an_object")
        .when(~object_id.rlike(_OBJECT_ID_PATTERN).eqNullSafe(True), "no_object_id")
        .when(
            F.try_variant_get(parsed, "$.channel", "map<string, variant>").isNull(),
            "no_channel",
        )
        .when(~_conforms_to_type(parsed, _CONTENT_SCHEMA), "malformed_field")
    )
    is_valid = F.col("reason").isNull()
    inserted_at = from_micros(
        F.conv(F.substring(object_id, 1, 8), 16, 10).cast("bigint") * SECOND
    )
    return (
        with_variant(lines, "line")
        .withColumn(
            "object_id",
            _variant_to_string(F.try_variant_get(parsed, "$._id['$oid']", "variant")),
        )
        .withColumn("reason", with_pushdown_barrier(reason))
        .withColumn(
            "content",
            with_pushdown_barrier(
                F.when(is_valid, _cast_variant(parsed, _CONTENT_SCHEMA))
            ),
        )
        .withColumns(
            {
                "harvested_at": F.when(is_valid, inserted_at),
                "line": F.when(~is_valid, F.col("line")),
            }
        )
        .select("line_id", "object_id", "content.*", "harvested_at", "line", "reason")
    )
