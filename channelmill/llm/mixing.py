"""Mix sources according to target weights into shards of fixed-length word blocks.

1. Concatenate each source's documents in a seeded order and split them into blocks.
2. Sample the number of slots per source in each shard. The multinomial draws are conditioned on the
   source quotas, because independent draws would miss a small source's target and exceed its limit.
3. Assign each source's n-th slot the n-th block of a pseudorandom permutation that changes every
   epoch, so no block repeats until all others have been used.
4. Join slots to blocks by index.

Only built-in functions are used, and no step collects an entire source into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.llm.documents import WORD_PATTERN, doc_key, sanitized_text
from channelmill.llm.expressions import let, integer_divide
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed
from channelmill.operators.ordered import SlicedGroups
from channelmill.sources.scratch import materialize

_SHUFFLE_ROUNDS = 32
_ROWS_PER_SLICE = 4096


def _source_sort_key() -> Column:
    """Return a non-null key that sorts by source, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), "source"), F.lit("~")).alias("source_key")


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map an index to its position in a keyed permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which is a bijection for
    any size and requires no sort or lookup table.
    """

    def apply_round(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with nulls last."""
    with Workspace(docs.sparkSession) as workspace:
        sources = docs.select(
            "source", _source_sort_key(), F.lit(0).alias("corpus")
        ).distinct()
        indexed_sources = SlicedGroups.by_range(
            sources, ["corpus"], ["source_key"], workspace
        ).look_back({"number": F.lit(1)})
        weight = F.get(
            F.lit([float(weight) for weight in weight_cycle]),
            (F.col("number") % len(weight_cycle)).cast("int"),
        )
        return materialize(indexed_sources.select("source", weight.alias("weight")))


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its limit."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (limit > weight * words_per_weight)
        total_words, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            zero_if_null(F.sum(F.when((weight > 0) & ~is_uncapped, limit))),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            return sources.withColumn(
                "target", F.least(limit, weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count


def _compute_shard_counts(
    sources: DataFrame, shard_blocks: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Compute the number of ``draws`` per source and shard.

    Each source gets one ticket per block in its quota. Tickets are permuted and split into shards,
    which is equivalent to one multinomial draw per shard, conditioned on the totals matching the quotas.
    """
    quota = F.col("quota")
    active_sources = sources.filter(quota > 0).select(
        "source_key", "quota", F.lit(0).alias("corpus")
    )
    sliced = SlicedGroups.by_range(
        active_sources, ["corpus"], ["source_key"], workspace
    )
    total_quota = F.lit(sliced.rows.agg(F.sum(quota)).first()[0]).cast("long")
    tickets = (
        sliced.look_back({"first_ticket": quota})
        .withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), quota - 1, F.lit(_ROWS_PER_SLICE)))
        )
        .repartition("source_key", "bundle")
        .withColumn(
            "ticket",
            F.explode(
                F.sequence(
                    "bundle", F.least(F.col("bundle") + _ROWS_PER_SLICE, quota) - 1
                )
            ),
        )
    )
    position = permute(
        F.col("first_ticket") + F.col("ticket"), total_quota, F.lit(seed)
    )
    shard_assignments = tickets.select(
        "source_key", integer_divide(position, shard_blocks).alias("shard")
    )
    return workspace.materialize(
        shard_assignments.groupBy("source_key", "shard").agg(
            F.count("*").alias("draws")
        )
    )


def _assign_blocks_to_slots(
    shard_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a block to each slot of each shard. A source's trailing partial block comes last in every epoch."""
    source_size, first_draw, draw, epoch, epoch_position = map(
        F.col, ("source_size", "first_draw", "draw", "epoch", "turn")
    )
    num_full_blocks = integer_divide(source_size, block_words)
    permuted_block = permute(
        epoch_position, num_full_blocks, F.xxhash64(F.lit(seed), "source_key", epoch)
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_key", draw), "source_key", draw
    )
    draw_offsets = SlicedGroups.by_number(
        shard_counts, ["source_key"], "shard", _ROWS_PER_SLICE
    ).look_back({"first_draw": F.col("draws")})
    remaining_words = (
        F.least(source_size, F.col("goal") - epoch * source_size)
        - epoch_position * block_words
    )
    return (
        join_skewed(draw_offsets, sources, "source_key")
        .withColumn(
            "draw", F.explode(F.sequence(first_draw, first_draw + F.col("draws") - 1))
        )
        .withColumns(
            {
                "epoch": integer_divide(draw, F.col("blocks")),
                "turn": draw % F.col("blocks"),
            }
        )
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source",
            "source_key",
            "epoch",
            F.when(epoch_position < num_full_blocks, permuted_block)
            .otherwise(epoch_position)
            .alias("block"),
            F.least(F.lit(block_words), remaining_words).alias("words"),
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A mix plan: ``documents`` holds each document's offset in its source, and ``slots`` maps slots to blocks."""

    documents: DataFrame
    slots: DataFrame
    block_words: int

    def _blocks_of_document(self) -> Column:
        last_word = F.col("offset") + F.col("size") - 1
        return F.sequence(
            integer_divide(F.col("offset"), self.block_words),
            integer_divide(last_word, self.block_words),
        )

    def spans(self) -> DataFrame:
        """Return the document spans in each ``shard`` and ``slot``, with start ``first_word`` and length ``words``."""
        offset = F.col("offset")
        block_start = F.col("block") * self.block_words
        start = F.greatest(offset, block_start)
        end = F.least(offset + F.col("size"), block_start + F.col("words"))
        segments = self.documents.filter("size > 0").withColumn(
            "block", F.explode(self._blocks_of_document())
        )
        sampled_segments = (
            segments.drop("source")
            .join(self.slots, ["source_key", "block"])
            .filter(start < end)
        )
        span_cols = [(start - offset).alias("first_word"), (end - start).alias("words")]
        return sampled_segments.select(
            "shard", "slot", "source", "source_key", "offset", "doc_id", *span_cols
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_counts = (
            self.spans()
            .groupBy("source_key", "offset")
            .agg(F.sum("words").alias("taken"))
        )
        doc_offsets = self.documents.withColumn(
            "offset", F.when(F.col("size") > 0, F.col("offset"))
        )
        return join_skewed(
            doc_offsets, sampled_counts, ["source_key", "offset"], "left"
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zero_if_null("taken").alias("taken"),
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the training blocks from the documents used to plan the mix.

        Returns one row per ``shard`` and ``slot``, with ``source``, ``epoch``, the word count ``words``,
        the single-space-joined ``text``, the ``doc_ids`` and their word offsets in the block as ``starts``.
        """
        location = F.struct(
            "source_key", "doc_id", "offset", self._blocks_of_document().alias("blocks")
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_key").orderBy("doc_key")
        )
        unique_texts = (
            docs.select(doc_key(), sanitized_text().alias("text"))
            .withColumn("copy", row_number)
            .filter("copy = 1")
        )
        doc_locations = self.documents.filter("size > 0").select(
            "doc_key", location.alias("place")
        )

        def split_into_segments(words: Column) -> Column:
            def build_segment(block: Column) -> Column:
                block_offset = block * self.block_words - F.col("place.offset")
                start = F.greatest(-block_offset, F.lit(0))
                segment_words = F.slice(
                    words,
                    (block_offset + start + 1).cast("int"),
                    (self.block_words - start).cast("int"),
                )
                return F.struct(
                    block.alias("block"),
                    start.alias("start"),
                    F.array_join(segment_words, " ").alias("text"),
                )

            return F.transform("place.blocks", build_segment)

        segments = unique_texts.join(doc_locations, "doc_key").select(
            "place.source_key",
            "place.doc_id",
            F.inline(
                let(
                    F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
                    split_into_segments,
                )
            ),
        )
        packed = segments.repartition("source_key", "block").groupBy(
            "source_key", "block"
        )
        packed = packed.agg(
            F.sort_array(F.collect_list(F.struct("start", "doc_id", "text"))).alias(
                "pieces"
            )
        )
        used_segments = F.filter(
            "pieces", lambda segment: segment["start"] < F.col("words")
        )
        text = F.expr("substring_index(array_join(pieces.text, ' '), ' ', int(words))")
        return packed.join(self.slots, ["source_key", "block"]).select(
            "shard",
            "slot",
            "source",
            "epoch",
            "words",
            text.alias("text"),
            used_segments["doc_id"].alias("doc_ids"),
            used_segments["start"].alias("starts"),
        )


def write_shards(blocks: DataFrame, path: str) -> None:
    """Write blocks to a new directory as one Parquet file per shard, sorted by slot."""
    blocks.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, given a ``weight`` for each ``source``.

    Each source contributes its target rounded to whole words, capped at ``max_repeats`` epochs.
    Blocks contain ``block_words`` words, though a source's final block and its last sampled block may
    be shorter. The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and a
    source with multiple weights uses the highest. Null and empty texts have size 0. Every row is a
    separate document, including duplicates and rows with a null ID. Empty input produces an empty mix.
    """
    if min(block_words, shard_blocks) < 1 or min(budget, max_repeats) < 0:
        raise ValueError(
            "Blocks and shards need a positive size, and budget and repeats cannot be negative."
        )
    source_size = F.col("source_size")
    rounded_target = F.col("goal")
    word_count = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    weights = weights.groupBy(_source_sort_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )

    def count_blocks(num_words: Column) -> Column:
        return integer_divide(num_words + block_words - 1, block_words)

    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.materialize(
            docs.select("doc_id", doc_key(), "source", _source_sort_key(), word_count)
        )
        sources = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = sources.join(weights, "source_key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
        sources = (
            _allocate_budget(workspace.materialize(sources), budget, max_repeats)
            .withColumn(
                "goal",
                F.least(
                    F.floor(F.col("target") + 0.5),
                    F.floor(source_size * float(max_repeats)),
                ),
            )
            .withColumn("blocks", count_blocks(source_size))
            .withColumn(
                "quota",
                F.when(
                    rounded_target > 0,
                    integer_divide(rounded_target, source_size) * F.col("blocks")
                    + count_blocks(rounded_target % source_size),
                ),
            )
        )
        shuffled = doc_sizes.withColumn("order", F.xxhash64(F.lit(seed), "doc_key"))
        ordered_docs = SlicedGroups.by_range(
            shuffled, ["source_key"], ["order", "doc_id"], workspace
        )
        targets = sources.select("source_key", "source_size", "target")
        documents = join_skewed(
            ordered_docs.look_back({"offset": F.col("size")}).drop("order"),
            targets,
            "source_key",
        )
        slots = _assign_blocks_to_slots(
            _compute_shard_counts(sources, shard_blocks, seed, workspace),
            sources,
            block_words,
            seed,
        )
        return MixPlan(materialize(documents), materialize(slots), block_words)
