"""Queries that run the corpus operators with production settings on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.llm import (
    chosen_path,
    decontamination,
    katz,
    language,
    lines,
    mixing,
    passages,
    quality,
    token_counts,
)
from channelmill.llm.documents import in_fold, read_table
from channelmill.sources.scratch import keeps_result_only


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs each."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, [5, 2, 1]), budget=1.5, max_repeats=2
    )


@keeps_result_only
def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return plan_standard_mix(read_table(spark, folder, "documents")).usage()


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard >= 0.8 on five-word shingles."""
    return chosen_path.jaccard_join(read_table(spark, folder, "documents"))


def dedup_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return passages.remove_repeated_passages(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str, cutoff: float = 0.3) -> DataFrame:
    """Score document quality with a model trained on positive labels, holding out 20% of the labels for testing."""
    held_out = in_fold(5, 0)
    trusted = read_table(spark, folder, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    scores, _ = quality.score_quality(read_table(spark, folder, "documents"), trusted)
    predicted = (F.col("score") >= cutoff).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document is contaminated with a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the corpus's own tags, holding out 25% for testing."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_length_histogram(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return a histogram of document lengths in tokens, with totals, quantiles and truncated totals per length."""
    docs = read_table(spark, folder, "documents")
    return token_counts.compute_length_histogram(
        docs, token_counts.Vocabulary.read(spark, vocabulary)
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.8."""
    return lines.remove_repeated_lines(read_table(spark, folder, "documents"))


@keeps_result_only
def language_model_scores(
    spark: SparkSession, folder: str, order: int = 3
) -> DataFrame:
    """Return each document's log probability under a Katz n-gram model of the corpus, holding out 10% for testing."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(10, 0)
    scores = katz.score_texts(docs, katz.fit_katz(docs.filter(~held_out), order))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
