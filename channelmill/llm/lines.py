"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.llm.documents import (
    WORD_PATTERN,
    join_to_documents,
    doc_key,
    with_text,
)
from channelmill.llm.expressions import let
from channelmill.llm.set_join import find_earlier_matches, materialize_token_sets
from channelmill.llm.workspace import Workspace
from channelmill.sources.scratch import materialize


def _explode_non_blank_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's position (``place``) and lowercased ``text``, with whitespace mapped to spaces."""
    lines = F.split(F.regexp_replace("text", r"[\x09\x0B-\x0D]", " "), "\n")
    exploded = docs.select("doc_id", doc_key(), "text").select(
        "*", F.posexplode(lines).alias("line_no", "line")
    )
    position = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key", "line_no"
    ).alias("place")
    non_blank = exploded.filter(F.ltrim("line") != "")
    return non_blank.select(position, F.lower("line").alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )


def _build_dedup_result(text: Column, unique_indices: Column) -> Column:
    """Return a struct of the text reduced to its blank lines and those at ``unique_indices``, plus the line counts."""

    def build_struct(new_text: Column, num_kept: Column, num_removed: Column) -> Column:
        counts = num_kept.cast("long").alias("kept_lines"), num_removed.cast(
            "long"
        ).alias("removed_lines")
        return F.struct(new_text.alias("text"), *counts)

    def rebuild_text(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(~line.rlike(WORD_PATTERN), i))
        )
        kept_lines = F.transform(
            F.sort_array(F.concat(unique_indices, blank_indices)), lambda i: lines[i]
        )
        return let(
            kept_lines,
            lambda kept: build_struct(
                F.array_join(kept, "\n"), F.size(kept), F.size(lines) - F.size(kept)
            ),
        )

    num_line_breaks = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit("\n"))
    )
    is_unchanged = text.isNull() | (F.size(unique_indices) > num_line_breaks)
    return F.when(
        is_unchanged, build_struct(text, F.size(unique_indices), F.lit(0))
    ).otherwise(let(F.split(text, "\n"), rebuild_text))


def _deduplicate_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each row as a ``doc`` struct, with deduplicated ``text`` and ``kept_lines``/``removed_lines`` counts."""
    with Workspace(docs.sparkSession) as workspace:
        lines = materialize_token_sets(_explode_non_blank_lines(docs), workspace)
        unique_lines = lines.select("item", "place.*").join(
            find_earlier_matches(lines, threshold, workspace), "item", "anti"
        )
        indices_by_doc = materialize(
            unique_lines.groupBy("doc_key").agg(
                F.collect_list("line_no").alias("novel")
            )
        )

    result = _build_dedup_result(F.col("doc.text"), F.coalesce("novel", F.array()))
    return join_to_documents(docs, indices_by_doc).select(
        "doc", "novel", F.inline(F.array(result))
    )


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate lines and return ``doc_id``, ``text``, ``kept_lines`` and ``removed_lines`` for every row.

    A line is removed if the Jaccard similarity between its set of lowercased words and that of any earlier
    line is at least ``threshold``, even if that line is itself removed. Lines are ordered by ``doc_id``, nulls
    last, and then by position in the text. Different texts with the same id are ordered by a hash.

    Blank lines are always kept, and a null text stays null. Rows with the same id and text are treated as
    one document and all get the same result.
    """
    results = _deduplicate_lines(docs.select("doc_id", "text"), threshold)
    return results.select("doc.doc_id", "text", "kept_lines", "removed_lines")


def apply_line_dedup(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Rewrite texts as in ``remove_repeated_lines``, recompute ``n_chars``, and drop rows that lose all their words."""
    deduplicated = _deduplicate_lines(docs, threshold).filter(
        "novel IS NOT NULL OR removed_lines = 0"
    )
    return deduplicated.select(with_text(docs, F.col("text"))).select("doc.*")
