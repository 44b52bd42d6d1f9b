"""Exact token counts, aggregated into a document length histogram that can be queried for any context limit."""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.llm.documents import sanitized_text
from channelmill.llm.workspace import Workspace
from channelmill.operators.ordered import SlicedGroups
from channelmill.sources.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that splits the text before byte-level BPE merges are applied.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows on a million whitespace characters.
_LONG_TEXT_THRESHOLD = 500_000
_LENGTHS_PER_SLICE = 64


def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import regex
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    text_encoder, pretoken_encoder = (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (_PRETOKENIZER_PATTERN, r"(?s).+")
    )

    def count_tokens(text: str) -> int:
        if len(text) < _LONG_TEXT_THRESHOLD:
            return len(text_encoder.encode_ordinary(text))
        return sum(
            len(pretoken_encoder.encode_ordinary(match[0]))
            for match in regex.finditer(_PRETOKENIZER_PATTERN, text)
        )

    return count_tokens


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a tokenizer file: tiktoken ranks, Hugging Face tokenizer JSON or a SentencePiece model."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Read a tokenizer file via Spark. Defaults to the 50k byte-level BPE file in the local ``TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        )
        suffix = os.path.splitext(path)[1]
        if suffix not in _COUNTER_FACTORIES:
            raise ValueError(
                f"A vocabulary file ends in one of {', '.join(_COUNTER_FACTORIES)}, unlike {path}."
            )
        return cls(
            suffix, bytes(spark.read.format("binaryFile").load(path).first()["content"])
        )

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text. Special token strings are treated as ordinary text."""
        return _COUNTER_FACTORIES[self.suffix](self.content)


def compute_token_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and untruncated ``length`` in tokens. Null and empty texts have length 0."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary.content)
    make_counter = _COUNTER_FACTORIES[vocabulary.suffix]

    @F.arrow_udf("long")
    def compute_lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = make_counter(broadcast_vocabulary.value)
        for texts in batches:
            yield pa.array([count_tokens(text.as_py()) for text in texts], pa.int64())

    return docs.select("doc_id", compute_lengths(sanitized_text()).alias("length"))


def compute_length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct document ``length`` in tokens.

    - ``documents``: number of documents with this length;
    - ``longer_documents``, ``longer_tokens``: suffix sums over all greater lengths;
    - ``quantile``: fraction of documents with this length or less;
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length;
    - ``total_documents``, ``total_tokens``: corpus totals.

    All rows are counted, including duplicates and rows with a null id. A null text has length 0, and
    empty input produces an empty histogram.
    """
    length = F.col("length")
    doc_count = F.col("documents")
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.materialize(
            compute_token_lengths(docs, vocabulary)
            .groupBy("length")
            .agg(F.count("*").alias("documents"))
        )
        totals = counts.agg(F.sum(doc_count), F.sum(length * doc_count)).first()
        total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)
        longest_first = counts.withColumns({"corpus": F.lit(0), "rank": -length})
        suffix_sums = SlicedGroups.by_number(
            longest_first, ["corpus"], "rank", _LENGTHS_PER_SLICE
        ).look_back(
            {"longer_documents": doc_count, "longer_tokens": length * doc_count}
        )
        return materialize(
            suffix_sums.select(
                "length",
                "documents",
                "longer_documents",
                "longer_tokens",
                ((total_documents - F.col("longer_documents")) / total_documents).alias(
                    "quantile"
                ),
                (
                    total_tokens
                    - F.col("longer_tokens")
                    + length * F.col("longer_documents")
                ).alias("truncated_tokens"),
                total_documents.alias("total_documents"),
                total_tokens.alias("total_tokens"),
            )
        )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count the documents over it (``cut_documents``) and tokens kept (``truncated_tokens``)."""
    limit = F.col("context_limit")
    length = F.col("length")

    def get_total_over_limit(suffix_sum_sql: str) -> F.Column:
        return F.max(F.when(length > limit, F.expr(suffix_sum_sql)).otherwise(0))

    truncated_docs = get_total_over_limit("longer_documents + documents")
    retained_tokens = (
        F.max("total_tokens")
        - get_total_over_limit("longer_tokens + length * documents")
        + limit * truncated_docs
    )
    per_limit = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    return per_limit.groupBy(limit).agg(
        truncated_docs.alias("cut_documents"), retained_tokens.alias("truncated_tokens")
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``length`` whose cumulative document fraction reaches it."""
    per_probability = histogram.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    return (
        per_probability.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
