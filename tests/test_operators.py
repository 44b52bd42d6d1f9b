"""Compare the generic operators with brute-force results, using groups that span multiple slices."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from channelmill.operators import keyed, overlap
from channelmill.operators.joins import join_skewed
from channelmill.operators.ordered import SlicedGroups, as_of_join, exact_median
from channelmill.operators.ranking import top_overall, top_per_group
from tests.comparing import assert_same_rows, get_final_plan, collect_rows
from tests.samples import table

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_rows(num_rows: int, seed: int = 0) -> list[tuple]:
    """Generate (group, unique step, nullable value) rows, with over half of them in one group."""
    rng = random.Random(seed)
    groups = ["hot"] * 30 + [f"g{n}" for n in range(25)]
    return [
        (rng.choice(groups), step, rng.choice([None, None, rng.randrange(-9, 99)]))
        for step in range(num_rows)
    ]


@pytest.mark.parametrize("slicing", ["by_range", "by_number"])
def test_look_back_carries_running_totals_and_last_values_across_slices(spark, slicing):
    rows = [
        (group, step, None if 100 < step < 400 else value)
        for group, step, value in generate_skewed_rows(600)
    ]
    df = table(spark, "group string, step int, value bigint", rows)
    if slicing == "by_range":
        sliced = SlicedGroups.by_range(df, ["group"], ["step"])
    else:
        sliced = SlicedGroups.by_number(df, ["group"], "step", 64)

    preceding, expected = defaultdict(list), []
    for group, step, value in rows:
        non_null = [x for x in preceding[group] if x is not None]
        expected.append(
            (
                group,
                step,
                value,
                len(preceding[group]),
                sum(non_null),
                non_null[-1] if non_null else None,
            )
        )
        preceding[group].append(value)

    value = F.col("value")
    assert sliced.rows.filter("group = 'hot'").select("_slice").distinct().count() >= 4
    assert_same_rows(
        sliced.look_back({"position": F.lit(1), "total": value}, {"previous": value}),
        expected,
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_median_matches_statistics_median(spark, seed):
    rows = (
        generate_skewed_rows(500, seed)
        + [("alike", 0, 7)] * 40
        + [("two", 0, 1), ("two", 0, 2), ("nulls", 0, None)]
    )
    values_by_group = defaultdict(list)
    for group, _, value in rows:
        if value is not None:
            values_by_group[group].append(value)
    medians = exact_median(
        table(spark, "group string, step int, value bigint", rows), ["group"], "value"
    )
    assert_same_rows(
        medians,
        [
            (group, float(statistics.median(values)))
            for group, values in values_by_group.items()
        ],
    )


def test_as_of_join_matches_latest_state_at_or_before_each_event(spark):
    states = [
        (group, time, key) for group, key, time in generate_skewed_rows(300, seed=3)
    ] + [(None, 0, -1)]
    events = [
        (group, time, key) for group, key, time in generate_skewed_rows(300, seed=4)
    ] + [(None, 50, -1)]

    def find_latest_state(group, time):
        matches = [
            (ts, key)
            for grp, ts, key in states
            if None not in (grp, ts, time) and grp == group and ts <= time
        ]
        return max(matches)[1] if matches else None

    joined_df = as_of_join(
        table(spark, "group string, time int, event int", events),
        table(spark, "group string, time int, state int", states),
        group="group",
        time="time",
        event_key="event",
        state_key="state",
    )
    assert_same_rows(
        joined_df,
        [
            (group, time, key, find_latest_state(group, time))
            for group, time, key in events
        ],
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group_is_consistent_with_and_without_window_group_limit(
    spark, configure, threshold
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    rows = [(group, step) for group, step, _ in generate_skewed_rows(300)]
    expected = [
        (*row, rank)
        for group in dict(rows)
        for rank, row in enumerate(
            [row for row in reversed(rows) if row[0] == group][:3], start=1
        )
    ]
    df = table(spark, "group string, step int", rows)
    assert_same_rows(top_per_group(df, ["group"], [F.desc("step")], 3), expected)


def test_top_overall_returns_rows_in_rank_order(spark):
    assert collect_rows(top_overall(spark.range(100), [F.desc("id")], 3)) == [
        (99, 1),
        (98, 2),
        (97, 3),
    ]


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = table(
        spark,
        "value string, key string, turn int",
        [("b", "k", 2), (None, "k", 1), ("c", "K", 3)],
    )
    assert_same_rows(
        keyed.first_per_key(df, ["key"], ["turn"]), [(None, "k", 1), ("c", "K", 3)]
    )
    assert_same_rows(
        keyed.last_per_key(df, ["key"], ["turn"]), [("b", "k", 2), ("c", "K", 3)]
    )


def test_merge_uses_null_safe_equality(spark):
    stored_df = table(spark, "key int, value string", [(1, None), (2, "a"), (3, "a")])
    incoming_df = table(
        spark, "key int, value string", [(1, None), (2, None), (4, None)]
    )
    expected = [
        (1, None, "unchanged"),
        (2, None, "updated"),
        (3, "a", "unchanged"),
        (4, None, "inserted"),
    ]
    assert_same_rows(keyed.merge(stored_df, incoming_df, "key"), expected)


def test_join_skewed_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    counts_df = df.groupBy("key").count()
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        for joined_df in (df.join(counts_df, "key"), join_skewed(df, counts_df, "key"))
    )
    assert "skew=true" not in get_final_plan(plain_join_df)
    assert "skew=true" in get_final_plan(skew_join_df)
    assert_same_rows(skew_join_df, plain_join_df)


@pytest.mark.parametrize(
    "min_shared, min_jaccard", [(3, Fraction(1, 20)), (1, Fraction(1, 3))]
)
def test_find_similar_sets_matches_brute_force(
    spark, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr(overlap, "SETS_PER_BLOCK", 5)
    rng = random.Random(5)
    sets = {
        owner: {
            int(rng.paretovariate(0.45)) for _ in range(rng.choice([2, 6, 20, 400]))
        }
        for owner in range(70)
    }
    # Jaccard boundary cases: 3 shared members out of 60 is exactly 1/20, and 3 out of 61 is just below it.
    sets |= {
        70: set(range(-33, 0)),
        71: set(range(-60, -30)),
        72: {-1, -2, -3, *range(-128, -100)},
    }
    expected = [
        (a, b, shared, shared / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b]))
        >= max(min_shared, min_jaccard * len(sets[a] | sets[b]))
    ]
    members_df = table(
        spark,
        "owner int, member bigint",
        [(owner, member) for owner in sets for member in sets[owner]],
    )
    assert len(expected) > 50
    assert_same_rows(
        overlap.find_similar_sets(members_df, min_shared, min_jaccard), expected
    )


def test_members_common_to_all_sets_yield_no_candidate_pairs_below_threshold(
    spark, monkeypatch
):
    materialized = []
    materialize = overlap.materialize
    monkeypatch.setattr(
        overlap,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    members_df = spark.range(40 * 600).selectExpr(
        "id div 40 AS owner", "if(id % 40 < 3, -1 - id % 40, id) AS member"
    )
    assert overlap.find_similar_sets(members_df, 3, Fraction(1, 20)).isEmpty()
    assert materialized[-1].isEmpty()
