"""Exact set-similarity join using prefix and positional filtering (Chaudhuri et al. 2006, Xiao et al. 2008).

Pairing all sets that share a member is quadratic in that member's frequency. However, two sets
with an overlap of t still share a member after each excludes its t - 1 most frequent members.
Candidate pairs are therefore generated from the rarer members only, and the excluded members are
looked up later to verify the remaining candidates. No set is ever collected into one row or task.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.operators.joins import join_skewed
from channelmill.operators.ordered import SlicedGroups
from channelmill.sources.scratch import materialize

# A member in more sets than this counts as frequent. Its sets are paired in blocks of about this size.
SETS_PER_BLOCK = 256
# Excluding more members yields fewer candidates but more lookups per pair. A set may exclude up to this
# many frequent members, even if its baseline limit is lower. Neither constant affects the result.
WIDESPREAD_ASIDE = 32

# Sets that contain a frequent member are grouped into size classes that grow by this factor.
SIZE_CLASS_RATIO = 1.5

_BUCKET = ("member", "class_a", "class_b")
_PAIR = ("a", "b", "size_a", "size_b")


def _multiply_ceil(count: Column, factor: Fraction) -> Column:
    return F.call_function(
        "div",
        count * factor.numerator + (factor.denominator - 1),
        F.lit(factor.denominator),
    )


def _multiply_floor(count: Column, factor: Fraction) -> Column:
    return F.call_function("div", count * factor.numerator, F.lit(factor.denominator))


@dataclass(frozen=True)
class _Thresholds:
    shared: int
    jaccard: Fraction

    def needed_by(self, size: Column) -> Column:
        """Return a set's minimum overlap with any partner, which is also the minimum partner size."""
        return F.greatest(F.lit(self.shared), _multiply_ceil(size, self.jaccard))

    def needed_by_smaller(self, size: Column) -> Column:
        """Return a set's minimum overlap with a partner of equal or greater size."""
        return F.greatest(
            F.lit(self.shared),
            _multiply_ceil(size, 2 * self.jaccard / (1 + self.jaccard)),
        )

    def largest_partner(self) -> Column:
        """Return the maximum partner size for which the member at ``position`` passes the prefix filter."""
        size, position = F.col("size"), F.col("position")
        positional_bound = _multiply_floor(position + 1, 1 + 1 / self.jaccard) - size
        return F.least(
            _multiply_floor(size, 1 / self.jaccard),
            F.when(position < F.col("reserve"), positional_bound),
        )

    def needed_by_pair(self) -> Column:
        """Return the minimum overlap required between sets ``a`` and ``b``."""
        total_size = F.col("size_a") + F.col("size_b")
        return F.greatest(
            F.lit(self.shared),
            _multiply_ceil(total_size, self.jaccard / (1 + self.jaccard)),
        )

    def put_aside(self, side: str) -> Column:
        """Return how many of its most frequent members one side of a pair excludes from its prefix."""
        return F.least(self.needed_by_pair() - 1, F.col(f"reserve_{side}"))


def _rank_shared_members(members: DataFrame, thresholds: _Thresholds) -> DataFrame:
    """Assign each set's shared members a ``position`` in descending order of frequency (``spread``).

    Each row also has its set's ``size`` and ``reserve``, the maximum number of members the set can exclude.
    """
    frequencies = members.groupBy("member").agg(F.count("*").alias("spread"))
    with_frequency = join_skewed(members, frequencies, "member")
    size = F.count("*")
    frequent_count = F.count_if(F.col("spread") > SETS_PER_BLOCK)
    max_excluded = F.greatest(
        thresholds.needed_by_smaller(size) - 1,
        F.least(frequent_count, F.lit(WIDESPREAD_ASIDE)),
    )
    set_stats = with_frequency.groupBy("owner").agg(
        size.alias("size"), max_excluded.alias("reserve")
    )
    shared_members = join_skewed(
        with_frequency.filter("spread > 1"),
        set_stats.filter(F.col("size") >= thresholds.shared),
        "owner",
    )
    by_frequency = SlicedGroups.by_range(
        shared_members, ["owner"], [F.desc("spread"), "member"]
    )
    return by_frequency.look_back(totals={"position": F.lit(1)})


def _assign_buckets(ranked: DataFrame, thresholds: _Thresholds) -> DataFrame:
    """Explode each set member into one row per candidate bucket and role (``smaller`` or larger set).

    A bucket is keyed by a member and a pair's size classes. Infrequent members have a single bucket.
    """
    size = F.col("size")
    min_size = thresholds.needed_by(F.col("size"))
    max_size = thresholds.largest_partner()

    def get_size_class(members: Column) -> Column:
        return F.when(
            F.col("spread") > SETS_PER_BLOCK, F.floor(F.log(SIZE_CLASS_RATIO, members))
        ).otherwise(0)

    def build_role(is_smaller: bool, low: Column, high: Column) -> Column:
        return F.struct(
            F.lit(is_smaller).alias("smaller"), low.alias("low"), high.alias("high")
        )

    own_class = get_size_class(size)
    partner_class = F.col("partner_class")
    return (
        ranked.filter(F.col("position") >= min_size - 1)
        .select(
            "*",
            F.inline(
                F.array(
                    build_role(True, size, max_size),
                    build_role(False, min_size, F.least(size, max_size)),
                )
            ),
        )
        .filter("low <= high")
        .withColumn(
            "partner_class",
            F.explode(
                F.sequence(get_size_class(F.col("low")), get_size_class(F.col("high")))
            ),
        )
        .withColumns(
            {
                "class_a": F.least(own_class, partner_class),
                "class_b": F.greatest(own_class, partner_class),
            }
        )
        .select(*_BUCKET, "smaller", "owner", "size", "reserve", "position")
    )


def _candidates(ranked: DataFrame, thresholds: _Thresholds) -> DataFrame:
    """Generate candidate pairs, with the smaller set as ``a`` and the prefix overlap count as ``met``.

    Only buckets with sets in both roles are joined. Their sets are hashed into blocks, and each pair
    of blocks is a separate join key, so no single task has to compare them all.
    """
    entries = _assign_buckets(ranked, thresholds)
    is_smaller = F.col("smaller")
    block_counts = (
        F.ceil(F.count_if(role) / SETS_PER_BLOCK) for role in (is_smaller, ~is_smaller)
    )
    buckets = (
        entries.groupBy(*_BUCKET)
        .agg(*block_counts)
        .toDF(*_BUCKET, "blocks_a", "blocks_b")
    )
    joinable = materialize(
        join_skewed(entries, buckets.filter("blocks_a > 0 AND blocks_b > 0"), _BUCKET)
    )

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            *_BUCKET,
            F.col("owner").alias(side),
            *(
                F.col(name).alias(f"{name}_{side}")
                for name in ("size", "reserve", "position")
            ),
            F.pmod(F.xxhash64("owner"), f"blocks_{side}").alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other_side}") - 1)).alias(
                f"block_{other_side}"
            ),
        )

    excluded_a = thresholds.put_aside("a")
    excluded_b = thresholds.put_aside("b")
    min_overlap = thresholds.needed_by_pair()
    return (
        assign_blocks(joinable.filter(is_smaller), "a", "b")
        .join(
            assign_blocks(joinable.filter(~is_smaller), "b", "a").hint("merge"),
            [*_BUCKET, "block_a", "block_b"],
        )
        .filter(
            (F.col("position_a") >= excluded_a)
            & (F.col("position_b") >= excluded_b)
            & (F.col("size_a") >= min_overlap)
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .groupBy(*_PAIR, excluded_a.alias("aside_a"), excluded_b.alias("aside_b"))
        .agg(
            F.count("*").alias("met"),
            F.min(F.least("position_a", "position_b")).alias("room"),
        )
        # Positional filter: any other common member was excluded and ranks before all prefix matches in both sets.
        .filter(
            F.col("met") + F.least("room", F.greatest("aside_a", "aside_b"))
            >= min_overlap
        )
    )


def find_similar_sets(
    members: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Find pairs of sets that meet both the ``min_shared`` overlap and ``min_jaccard`` similarity thresholds.

    ``members`` must have one row per distinct ``owner`` and ``member``. Returns the owners ``a``
    and ``b`` (a < b), their ``shared`` member count and their ``jaccard`` index.
    """
    if min_jaccard <= 0:
        raise ValueError("min_jaccard must be positive.")
    thresholds = _Thresholds(min_shared, min_jaccard)
    ranked = materialize(_rank_shared_members(materialize(members), thresholds))

    sides = F.expr("stack(2, a, b, aside_a, b, a, aside_b) AS (owner, partner, aside)")
    excluded_positions = F.when(
        F.col("aside") > 0, F.sequence(F.lit(0), F.col("aside") - 1)
    )
    lookups = _candidates(ranked, thresholds).select(*_PAIR, "met", sides)
    excluded_members = join_skewed(
        lookups.withColumn("position", F.explode_outer(excluded_positions)),
        ranked.select("owner", "position", "member"),
        ["owner", "position"],
        "left",
    )
    partner_members = ranked.select(
        F.col("owner").alias("partner"), "member", F.col("member").alias("common")
    )
    return (
        join_skewed(excluded_members, partner_members, ["partner", "member"], "left")
        .groupBy(*_PAIR, "met")
        .agg((F.col("met") + F.count_distinct("common")).alias("shared"))
        .filter(F.col("shared") >= thresholds.needed_by_pair())
        .withColumn("jaccard", F.expr("shared / (size_a + size_b - shared)"))
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "shared", "jaccard")
    )
