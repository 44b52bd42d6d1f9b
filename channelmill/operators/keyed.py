"""Deduplicate, compare and upsert rows by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _deduplicate_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in key_columns))
    deduplicated = df.groupBy(*key_columns).agg(
        agg_fn(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(
            column if column in key_columns else f"_row.{column}"
            for column in df.columns
        )
    )


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order.

    Uses an aggregation, so each task reduces its rows to one per key before the shuffle.
    """
    return _deduplicate_by_key(df, key_columns, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in sort order."""
    return _deduplicate_by_key(df, key_columns, order_by, F.max_by)


def exclude_existing_keys(
    incoming: DataFrame, stored: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``.

    A plain anti-join would shuffle every stored key regardless of the input size, so a semi-join
    first filters the stored keys to those in ``incoming``. When the input is small, Spark
    broadcasts it, and the stored table only needs one scan of its key column.
    """
    existing_keys = stored.select(key).join(
        incoming.select(key).distinct(), key, "left_semi"
    )
    return incoming.join(existing_keys, key, "left_anti").select(*incoming.columns)


def compare_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Compare two tables with a full outer join on ``key``, which must be unique in each.

    The ``stored`` and ``incoming`` structs hold the non-key columns, or null if that side lacks the
    key. ``action`` is the effect an upsert would have: inserted, updated or unchanged.
    """
    values = F.struct(*(column for column in stored.columns if column != key))
    old, new = F.col("stored"), F.col("incoming")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        stored.select(key, values.alias("stored"))
        .join(incoming.select(key, values.alias("incoming")), key, "full")
        .withColumn("action", action)
    )


def merge(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return ``stored`` with the incoming rows upserted, plus the ``action`` for each row."""
    compared = compare_by_key(stored, incoming, key)
    return compared.withColumn("_row", F.coalesce("incoming", "stored")).select(
        key, "_row.*", "action"
    )
