"""Profile schema drift by tracking JSON paths and types in API responses over time, without a predefined schema."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF, with_variant
from channelmill.functions.numbers import zero_if_null
from channelmill.harvest.answers import CALL_KEY_COLUMNS
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import union_all
from channelmill.session import session_settings
from channelmill.sources.dataset import Responses
from channelmill.sources.scratch import Scratch, materialize

# Nesting levels expanded per job. Deeper levels are deferred to the next job.
LEVELS_PER_JOB = 8
# Target bytes of JSON per task. Expanded paths use many times the memory of the compressed bodies.
BYTES_PER_TASK = 1 << 24

_ATTEMPT = ("kind", *CALL_KEY_COLUMNS, "fetched_at")
_BODY = "$"
_SCALAR = "decode(schema_of_variant(value), 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number')"


def _build_node_struct(
    path: Column, json_type: Column | None = None, value: Column | None = None
) -> Column:
    typed_fields = F.lit(json_type).cast("string").alias("json_type"), F.lit(
        value
    ).cast("variant").alias("value")
    return F.struct(path.alias("path"), *typed_fields)


def _expand_json_level(nodes_df: DataFrame) -> DataFrame:
    """Replace each unexpanded node's ``value`` with its ``json_type`` and add a node for each of its children."""
    path, value, members, elements = map(
        F.col, ("path", "value", "members", "elements")
    )
    json_type = (
        F.when(members.isNotNull(), "object")
        .when(elements.isNotNull(), "array")
        .otherwise(F.expr(_SCALAR))
    )
    child_nodes = F.coalesce(
        F.transform(
            members,
            lambda member: _build_node_struct(
                F.concat(path, F.lit("."), member["key"]), value=member["value"]
            ),
        ),
        F.transform(
            elements,
            lambda element: _build_node_struct(
                F.concat(path, F.lit("[]")), value=element
            ),
        ),
        F.array(),
    )
    unpacked_df = nodes_df.withColumns(
        {
            "members": F.map_entries(value.try_cast("map<string, variant>")),
            "elements": value.try_cast("array<variant>"),
        }
    )
    current_node = F.array(_build_node_struct(path, F.coalesce("json_type", json_type)))
    return unpacked_df.select(
        *_ATTEMPT, "count", F.inline(F.concat(current_node, child_nodes))
    )


def _count_values_per_body(responses: Responses, scratch: Scratch) -> DataFrame:
    """Return the ``count`` of JSON values per successful attempt, ``path`` and ``json_type``."""
    responses_df = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in responses._asdict().items()
    )
    successful_df = responses_df.filter("error IS NULL")
    total_bytes = successful_df.agg(
        zero_if_null(F.sum(F.octet_length("body")))
    ).first()[0]
    num_partitions = max(
        math.ceil(total_bytes / BYTES_PER_TASK),
        responses_df.sparkSession.sparkContext.defaultParallelism,
    )
    parsed_df = with_variant(
        successful_df.repartition(num_partitions, *_ATTEMPT).dropDuplicates(
            list(_ATTEMPT)
        ),
        "body",
    )
    valid_df = parsed_df.filter(
        F.try_variant_get("parsed", "$.items", "array<variant>").isNotNull()
    )
    root = _build_node_struct(F.lit(_BODY), value=F.col("parsed"))
    nodes_df = valid_df.select(
        *_ATTEMPT, F.lit(1).alias("count"), F.inline(F.array(root))
    )
    partial_counts = []
    total_count = F.sum("count").alias("count")
    while True:
        for _ in range(LEVELS_PER_JOB):
            nodes_df = _expand_json_level(nodes_df)
        grouped_nodes = nodes_df.groupBy(
            *_ATTEMPT, "path", "json_type", F.to_json("value").alias("unopened")
        )
        counts_df, metrics = scratch.measure(
            grouped_nodes.agg(total_count), values=F.count("unopened")
        )
        partial_counts.append(counts_df.filter("unopened IS NULL"))
        if not metrics["values"]:
            break
        unexpanded_df = counts_df.filter("unopened IS NOT NULL").repartition(
            num_partitions, *_ATTEMPT
        )
        nodes_df = unexpanded_df.withColumn("value", F.parse_json("unopened"))
    if len(partial_counts) == 1:
        return partial_counts[0]
    # Re-aggregate because a key containing a dot can have the same path as a nested field counted by a later job.
    return (
        union_all(partial_counts)
        .repartition(num_partitions, *_ATTEMPT)
        .groupBy(*_ATTEMPT, "path", "json_type")
        .agg(total_count)
    )


def profile_schema_drift(responses: Responses) -> DataFrame:
    """Return value and body counts and first/last seen times per kind, JSON path and type in successful attempts."""
    spark = responses.channel.sparkSession
    with Scratch(spark) as scratch, session_settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
        path_stats_df = scratch.materialize(
            _count_values_per_body(responses, scratch)
            .groupBy("kind", "path", "json_type")
            .agg(
                F.sum("count").alias("value_count"),
                F.call_function("count", *map(F.col, _ATTEMPT[1:])).alias("body_count"),
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
            )
        )
        body_totals_df = path_stats_df.filter(F.col("path") == _BODY).select(
            "kind", F.col("body_count").alias("bodies")
        )
        joined_df = join_skewed(
            path_stats_df.filter(F.col("path") != _BODY), body_totals_df, "kind"
        )
        body_share = (F.col("body_count") / F.col("bodies")).alias("body_share")
        return materialize(
            joined_df.select(
                *path_stats_df.columns[:5], body_share, "first_seen", "last_seen"
            )
        )
