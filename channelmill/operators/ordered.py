"""Skew-resistant operations on ordered groups: row numbers, previous values, as-of joins and medians.

A window function sends an entire group to one task. These operators first split each group into
ordered slices, run the window within each slice, and use one summary row per slice to carry results
forward to later slices. Group columns must not be null; wrap nullable columns in a struct.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.sources.scratch import Scratch, materialize

_SLICE_COLUMN = "_slice"


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class SlicedGroups:
    """Rows tagged with a slice id that is non-decreasing in each group's sort order."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def by_range(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order_by: Sequence[Column | str],
        scratch: Scratch | None = None,
    ) -> "SlicedGroups":
        """Range-partition the rows into evenly sized slices, for any sort order.

        Small groups stay in one slice, while skewed groups span several. Spark resamples the range
        boundaries on each evaluation, so the sliced rows are materialized once, in ``scratch`` if given.
        """
        sliced = df.repartitionByRange(*group, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        return cls(
            scratch.materialize(sliced) if scratch else materialize(sliced),
            group,
            order_by,
        )

    @classmethod
    def by_number(
        cls, df: DataFrame, group: Sequence[str], index_column: str, slice_size: int
    ) -> "SlicedGroups":
        """Split groups into slices of at most ``slice_size`` rows. ``index_column`` must be unique per group."""
        return cls(
            df.withColumn(_SLICE_COLUMN, F.floor(F.col(index_column) / slice_size)),
            group,
            [index_column],
        )

    def look_back(
        self,
        totals: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each group.

        Each ``totals`` expression is summed over those rows, defaulting to 0; summing 1 gives a
        zero-based row number. Each ``latest`` expression yields its last non-null value in those
        rows, and requires the sort order to consist of ascending column names.
        """
        totals, latest = totals or {}, latest or {}
        slice_key = [*self.group, _SLICE_COLUMN]
        row_window = _preceding_rows_window(slice_key, self.order)
        slice_window = _preceding_rows_window(self.group, [_SLICE_COLUMN])

        slice_summaries = self.rows.groupBy(*slice_key).agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order))).alias(
                    name
                )
                for name, value in latest.items()
            ),
        )
        carry = F.struct(
            *(F.sum(name).over(slice_window).alias(name) for name in totals),
            *(
                F.last(name, ignorenulls=True).over(slice_window).alias(name)
                for name in latest
            ),
        )
        carry_by_slice = slice_summaries.select(
            *slice_key,
            F.when(F.count("*").over(slice_window) > 0, carry).alias("_carry"),
        ).filter(F.col("_carry").isNotNull())

        within_slice_exprs = {
            name: F.sum(value).over(row_window) for name, value in totals.items()
        } | {
            name: F.last(value, ignorenulls=True).over(row_window)
            for name, value in latest.items()
        }
        combined_exprs = {
            name: zero_if_null(name) + zero_if_null(f"_carry.{name}") for name in totals
        } | {name: F.coalesce(name, f"_carry.{name}") for name in latest}
        joined = self.rows.withColumns(within_slice_exprs).join(
            carry_by_slice, slice_key, "left"
        )
        return joined.withColumns(combined_exprs).drop(_SLICE_COLUMN, "_carry")


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    group: str,
    time: str,
    event_key: str,
    state_key: str,
) -> DataFrame:
    """Join each event to the latest state in its group at or before the event time.

    The inputs must share only the ``group`` and ``time`` columns. Ties on time are broken by the
    highest ``state_key``. Events with no match, or a null group or time, get null state columns.
    The inputs are unioned into one timeline, which avoids the fan-out of a range join.
    """
    state_columns = [column for column in states.columns if column not in (group, time)]
    valid_states = states.dropna(subset=[group, time]).select(
        group, time, state_key, F.struct(*state_columns).alias("_state")
    )
    timeline = events.unionByName(valid_states, allowMissingColumns=True).withColumns(
        {"_group": F.struct(group), "_is_event": F.col("_state").isNull()}
    )
    sliced = SlicedGroups.by_range(
        timeline, ["_group"], [time, "_is_event", state_key, event_key]
    )
    matched = sliced.look_back(latest={"_match": F.col("_state")})
    return matched.filter("_is_event").select(*events.columns, "_match.*")


def exact_median(df: DataFrame, group: Sequence[str], value_column: str) -> DataFrame:
    """Compute each group's exact ``median``, ignoring nulls and averaging the middle two for even counts.

    Spark's built-in exact percentile holds all of a group's values in one task. This counts the rows
    per slice instead, then searches only the slices that contain a middle position.
    """
    value_counts = (
        df.dropna(subset=[value_column])
        .groupBy(*group, value_column)
        .agg(F.count("*").alias("_count"))
    )
    sliced = SlicedGroups.by_range(value_counts, group, [value_column]).rows
    slice_key = [*group, _SLICE_COLUMN]

    def contains_median(start: Column, size_column: str) -> Column:
        total = F.col("_total")
        return (start * 2 <= total) & ((start + F.col(size_column)) * 2 >= total)

    median_slices = (
        sliced.groupBy(*slice_key)
        .agg(F.sum("_count").alias("_size"))
        .withColumn(
            "_start",
            zero_if_null(
                F.sum("_size").over(_preceding_rows_window(group, [_SLICE_COLUMN]))
            ),
        )
        .withColumn("_total", F.sum("_size").over(Window.partitionBy(*group)))
        .filter(contains_median(F.col("_start"), "_size"))
    )
    middle_values = (
        sliced.join(median_slices, slice_key)
        .withColumn(
            "_start",
            F.col("_start")
            + zero_if_null(
                F.sum("_count").over(_preceding_rows_window(slice_key, [value_column]))
            ),
        )
        .filter(contains_median(F.col("_start"), "_count"))
    )
    return middle_values.groupBy(*group).agg(F.avg(value_column).alias("median"))
