"""Select the top N rows, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALTS = 1024


def _rank_and_limit(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a one-based rank in ``place``.

    ``order_by`` must define a total order. Spark rewrites the rank filter as a limit applied before
    the shuffle, so a skewed group sends at most ``limit`` rows per task. That optimization only
    applies up to a configured threshold; above it, groups are salted and pre-ranked to the same effect.
    """
    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(_SALTS)))
        df = _rank_and_limit(salted, [*group, "_salt"], order_by, limit).drop(
            "_salt", "place"
        )
    return _rank_and_limit(df, group, order_by, limit)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows in sort order, with a one-based rank in ``place``."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
