"""Equi-joins on potentially skewed keys, such as a video that accounts for a third of all comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``df.join(other, on, how)`` so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An aggregation on the join key immediately before or
    after the join silently disables this. Adding a hash of the key as an extra join key leaves the
    result unchanged, but gives the join a partitioning that no adjacent operator shares. Spark can
    still broadcast either side if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn("_key_hash", F.hash(*join_keys)) for side in (df, other)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")
