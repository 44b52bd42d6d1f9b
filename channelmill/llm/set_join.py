"""Exact Jaccard similarity self-join that matches each token set to a similar earlier one.

Implements PPJoin (Xiao et al., 2008) using only built-in functions. No filter has false negatives:

- Prefix: with tokens sorted by ascending frequency, similar sets share a prefix token.
- Length: sets are partitioned by size, and a pair is compared only in the smaller set's partition.
- Position: enough tokens must remain after the shared token to reach the required overlap.
- Bitmap (Sandes et al., 2020): each differing bit between two token bitmaps implies a differing token.

Each set needs only one match, so near-duplicate clusters are never expanded into all pairs. A semi
join first finds the few sets that have a candidate. Each is checked against the earliest set for
each of its prefix tokens, and only those still unmatched are verified against all earlier candidates.
An item bitmap selects those few sets, which avoids shuffling the tokens of the rest.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.llm.expressions import integer_divide
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed
from channelmill.operators.keyed import union_all

# Tokens are counted in buckets keyed by this many top hash bits. Fewer buckets give a coarser frequency
# order, but any order yields the same matches, and a fixed-size table fits in every task's memory.
_CELL_BITS = 18
_CELL_SHIFT = 64 - _CELL_BITS
_LENGTH_RATIO = 1.5
# Length partition range for each bitmap width in 64-bit words. The ranges start at set sizes 1, 58 and 130.
# The three ranges are joined sequentially, which also limits the disk usage of the postings.
_PARTITIONS_BY_WORDS = {1: (0, 9), 2: (10, 11), 4: (12, 63)}
_NO_DICTIONARY = {"parquet.enable.dictionary": "false"}
# An item bitmap has one row per block of this many 64-bit words. Bitmaps up to about 30 MB are broadcast.
_BLOCK_WORDS = 8
_BROADCAST_BLOCKS = 1 << 18


def token_set(text: Column) -> Column:
    """Return the distinct hashes of a text's space-separated tokens."""
    hashes = F.array_distinct(
        F.transform(F.split(text, " "), lambda token: F.xxhash64(token))
    )
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def materialize_token_sets(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Deduplicate by ``digest``, keeping the first ``place``, and store each ``text`` as ``tokens`` with an ``item`` id."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("place"))
    deduplicated = texts.withColumn("copy", row_number).filter("copy = 1")
    sets = deduplicated.select(
        "place", token_set(F.col("text")).alias("tokens"), "digest"
    )
    return workspace.materialize(
        sets.withColumn("item", F.monotonically_increasing_id()), **_NO_DICTIONARY
    )


def _filter_by_items(
    rows: DataFrame, items: DataFrame, how: str, workspace: Workspace
) -> DataFrame:
    """Semi or anti join on ``item`` via a bitmap. Ids form contiguous runs, so it is usually small enough to broadcast."""
    block = integer_divide(F.col("item"), 64 * _BLOCK_WORDS)
    word_index = F.shiftright("item", 6) % _BLOCK_WORDS
    bit_mask = F.expr("shiftleft(1L, int(item & 63))")
    words = F.array(
        *(
            F.bit_or(F.when(word_index == index, bit_mask).otherwise(0))
            for index in range(_BLOCK_WORDS)
        )
    )
    bitmap = workspace.materialize(
        items.groupBy(block.alias("block")).agg(words.alias("marks"))
    )
    if bitmap.count() <= _BROADCAST_BLOCKS:
        bitmap = F.broadcast(bitmap)
    return rows.join(
        bitmap,
        (block == F.col("block"))
        & (F.col("marks")[word_index].bitwiseAND(bit_mask) != 0),
        how,
    )


def _length_partition(size: Column) -> Column:
    return F.floor(F.ln(size) / math.log(_LENGTH_RATIO)).cast("int")


def _bitmap_column_names(words: int) -> list[str]:
    return [f"bits{word_index}" for word_index in range(words)]


@dataclass(frozen=True)
class _JaccardThreshold:
    """Jaccard threshold stored as the integer ratio ``part / whole`` to avoid rounding errors in the bounds."""

    part: int
    whole: int

    def smallest_partner(self, size: Column) -> Column:
        return integer_divide(
            size.cast("long") * self.part + self.whole - 1, self.whole
        )

    def least_overlap(self, size_sum: Column) -> Column:
        return integer_divide(
            size_sum.cast("long") * self.part + self.part + self.whole - 1,
            self.part + self.whole,
        )

    def reached(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets whose sizes total ``size_sum``."""
        return (
            overlap.cast("long") * (self.part + self.whole)
            >= size_sum.cast("long") * self.part
        )

    def allows(self, hamming_distance: Column, size_sum: Column) -> Column:
        return hamming_distance.cast("long") * (
            self.part + self.whole
        ) <= size_sum.cast("long") * (self.whole - self.part)


def _compute_frequency_rank_masks(sets: DataFrame) -> DataFrame:
    """Build one array of per-bucket XOR masks that replace a token's bucket id with its frequency rank, rarest first."""
    bucket = F.shiftrightunsigned("token", _CELL_SHIFT).cast("int").alias("cell")
    max_bucket = (1 << _CELL_BITS) - 1
    bucket_counts = (
        sets.select(F.explode("tokens").alias("token")).groupBy(bucket).count()
    )
    buckets = (
        sets.sparkSession.range(max_bucket + 1)
        .toDF("cell")
        .join(bucket_counts, "cell", "left")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.shiftleft(zero_if_null("count"), _CELL_BITS) + F.col("cell"))
    )

    def pack_bucket_and_rank(entry: Column, rank: Column) -> Column:
        return F.shiftleft(entry.bitwiseAND(max_bucket), _CELL_BITS) + rank

    def to_xor_mask(entry: Column, bucket_id: Column) -> Column:
        # Also flip the sign bit so that signed token values sort in rank order.
        return F.shiftleft(
            entry.bitwiseXOR(bucket_id).bitwiseXOR(1 << _CELL_BITS - 1), _CELL_SHIFT
        )

    return buckets.agg(
        F.transform(
            F.sort_array(F.transform(rarest_first, pack_bucket_and_rank)), to_xor_mask
        ).alias("flips")
    )


def _build_prefixes(
    sets: DataFrame, rank_masks: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return each ``item`` with its ``size``, its bitmap columns and the ``prefix`` of its rarest tokens."""
    size = F.size("tokens")

    def apply_rank_mask(token: Column) -> Column:
        ranked_token = token.bitwiseXOR(
            F.col("flips")[F.shiftrightunsigned(token, _CELL_SHIFT)]
        )
        return F.coalesce(
            ranked_token, F.lit(0)
        )  # Spark sorts arrays of non-nullable elements without boxing.

    def build_bitmap_word(word_index: int) -> Column:
        value = F.lit(0).cast("long")
        for words, partition_range in _PARTITIONS_BY_WORDS.items():
            xor_sql = "bits ^ shiftleft(1L, int(token & 63))"
            xor_sql = (
                xor_sql
                if words == 1
                else f"if((token & {64 * words - 64}) = {64 * word_index}, {xor_sql}, bits)"
            )
            if word_index < words:
                bits = F.expr(f"aggregate(tokens, 0L, (bits, token) -> {xor_sql})")
                value = F.when(
                    _length_partition(size).between(*partition_range), bits
                ).otherwise(value)
        return value

    # The mask table is referenced only once, so Spark inlines the lookup instead of copying it into every row.
    sets = sets.withColumn("flips", rank_masks.scalar())
    sorted_tokens = F.sort_array(F.transform("tokens", apply_rank_mask))
    prefix = F.slice(
        sorted_tokens, 1, (size - threshold.smallest_partner(size) + 1).cast("int")
    )
    return sets.select("item", size, *map(build_bitmap_word, range(4)), prefix).toDF(
        "item", "size", *_bitmap_column_names(4), "prefix"
    )


def _build_postings(
    prefixes: DataFrame, threshold: _JaccardThreshold, words: int
) -> DataFrame:
    """Build postings for one length range: a row per prefix token and partition where it can be the first shared token."""
    size, (min_partition, max_partition) = F.col("size"), _PARTITIONS_BY_WORDS[words]
    first_partition = F.greatest(
        _length_partition(threshold.smallest_partner(size)), F.lit(min_partition)
    )
    last_partition = F.least(_length_partition(size), F.lit(max_partition))
    folded_bitmap = (
        F.expr(" ^ ".join(_bitmap_column_names(4)[index::words])).alias(name)
        for index, name in enumerate(_bitmap_column_names(words))
    )
    # Minimum set size in the partition. Rounding can only lower it, so no posting is dropped.
    min_size = F.ceil(F.pow(_LENGTH_RATIO, "partition") * (1 - 1e-12))
    partition_prefix = F.slice(
        "prefix", 1, (size - threshold.least_overlap(size + min_size) + 1).cast("int")
    )
    return (
        prefixes.filter(first_partition <= last_partition)
        .select(
            "item",
            "size",
            "prefix",
            *folded_bitmap,
            F.explode(F.sequence(first_partition, last_partition)).alias("partition"),
        )
        .select("*", F.posexplode(partition_prefix).alias("position", "token"))
        .withColumn("rest", size - F.col("position"))
        .select(
            F.hash("token", "partition").alias("key"),
            "item",
            "size",
            "rest",
            *_bitmap_column_names(words),
        )
    )


def _is_candidate_pair(threshold: _JaccardThreshold, words: int) -> Column:
    """Check that postings ``own`` and ``other`` share a join key and pass the bitmap, length and position filters."""
    size_sum = F.col("own.size") + F.col("other.size")
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(own.{name} ^ other.{name})"
            for name in _bitmap_column_names(words)
        )
    )
    return (
        (F.col("own.key") == F.col("other.key"))
        & threshold.allows(hamming_distance, size_sum)
        & threshold.reached(F.least("own.size", "other.size"), size_sum)
        & threshold.reached(F.least("own.rest", "other.rest"), size_sum)
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Keep ``item``/``partner`` pairs that meet the threshold, returning the item and the partner's place as ``match``."""
    partner_sets = sets.selectExpr(
        "item AS partner", "tokens AS partner_tokens", "place AS match"
    )
    joined = join_skewed(
        join_skewed(pairs, partner_sets, "partner"),
        sets.select("item", "tokens"),
        "item",
    )
    overlap = F.size(F.array_intersect("tokens", "partner_tokens"))
    return joined.filter(
        threshold.reached(overlap, F.size("tokens") + F.size("partner_tokens"))
    ).select("item", "match")


def find_earlier_matches(
    sets: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return each ``item`` that meets the Jaccard threshold with an earlier set, and that set's ``place`` as ``match``.

    ``sets`` is the output of ``materialize_token_sets``. Sets must be non-empty and ``place`` must be unique.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    exact_threshold = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )
    rank_masks = workspace.materialize(
        _compute_frequency_rank_masks(sets), **_NO_DICTIONARY
    )
    prefixes = workspace.materialize(
        _build_prefixes(sets, rank_masks, exact_threshold), **_NO_DICTIONARY
    )
    postings_by_range = []
    for words in _PARTITIONS_BY_WORDS:
        postings = _build_postings(prefixes, exact_threshold, words)
        has_candidate = _is_candidate_pair(exact_threshold, words) & (
            F.col("own.item") != F.col("other.item")
        )
        candidate_postings = workspace.materialize(
            postings.alias("own").join(postings.alias("other"), has_candidate, "semi")
        )
        postings_by_range.append(
            candidate_postings.withColumns(
                dict.fromkeys(_bitmap_column_names(4)[words:], F.lit(0).cast("long"))
            )
        )
    workspace.release(prefixes)

    candidate_postings = union_all(postings_by_range)
    candidate_sets = _filter_by_items(
        sets.select("item", "place", "tokens"), candidate_postings, "semi", workspace
    )
    candidate_sets = workspace.materialize(candidate_sets, **_NO_DICTIONARY)
    postings = workspace.materialize(
        candidate_postings.join(candidate_sets.drop("tokens"), "item"), **_NO_DICTIONARY
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("place"))
    earliest_postings = postings.withColumn("turn", row_number).filter("turn = 1")

    def find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        # A redundant second join key forces a dedicated shuffle, which lets Spark split skewed partitions.
        same_key_hash = F.hash("own.key") == F.hash("other.key")
        join_condition = (
            _is_candidate_pair(exact_threshold, 4)
            & same_key_hash
            & (F.col("other.place") < F.col("own.place"))
        )
        pairs = left.alias("own").join(right.alias("other"), join_condition)
        return pairs.selectExpr("own.item", "other.item AS partner").distinct()

    initial_matches = workspace.materialize(
        _verify_candidates(
            find_candidate_pairs(postings, earliest_postings),
            candidate_sets,
            exact_threshold,
        )
    )
    pairs = workspace.materialize(
        find_candidate_pairs(
            _filter_by_items(postings, initial_matches, "anti", workspace), postings
        )
    )
    paired_sets = _filter_by_items(
        candidate_sets,
        pairs.selectExpr("explode(array(item, partner)) AS item"),
        "semi",
        workspace,
    )
    matches = initial_matches.unionByName(
        _verify_candidates(pairs, paired_sets, exact_threshold)
    )
    return matches.groupBy("item").agg(F.min("match").alias("match"))
