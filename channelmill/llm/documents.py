"""Helpers for reading corpus tables and joining results back to their source documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.operators.joins import join_skewed
from channelmill.sources.dataset import find_table

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from a data directory."""
    path = find_table(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    return spark.read.parquet(path)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def doc_key() -> Column:
    """Hash the id and text into a join key that distinguishes documents even with null or duplicate ids."""
    return F.xxhash64("doc_id", "text").alias("doc_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results to documents on ``doc_key``, nesting the original document columns in the ``doc`` struct."""
    return join_skewed(
        docs.select(doc_key(), F.struct("*").alias("doc")), results, "doc_key", how
    )


def with_text(docs: DataFrame, text: Column) -> Column:
    """Return the ``doc`` struct with its text replaced and ``n_chars`` updated, if that column exists."""
    doc = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return doc.alias("doc")
