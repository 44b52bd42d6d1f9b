"""Language identification with a string kernel, Nyström landmarks and kernel ridge regression.

The kernel of two texts is the number of distinct byte n-grams, of all lengths up to four, present
in both, divided by the geometric mean of their n-gram counts. Case is ignored, and non-letters
are treated as spaces. Each language is fitted one-vs-rest in the span of a few landmark texts.
The product of the landmarks' n-gram matrix and their coefficients is precomputed, so scoring a
batch of texts takes a single product of its sparse presence matrix with that dense weight matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.llm.arrays import (
    CHUNK_BYTES,
    get_bytes_and_offsets,
    sum_lists,
    rebatch_by_text_size,
    slice_texts,
)
from channelmill.llm.documents import sanitized_text
from channelmill.llm.sums import sum_over_batches
from channelmill.llm.words import is_letter
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits. The rest of the 32 bits hold the text's index within its chunk.
_NGRAM_HASH_BITS = 20
_SPACE = 32


def _extract_distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse presence matrix of a chunk of texts: each text's distinct n-grams, and the row offsets."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", "    ")
    )
    letters = np.pad(
        np.where(is_letter(data), data, np.uint8(_SPACE)),
        (3, 0),
        constant_values=_SPACE,
    )
    text_tags = np.arange(len(offsets), dtype=np.uint32) << _NGRAM_HASH_BITS
    # Every text ends with four spaces, so no n-gram includes a letter from the previous text.
    windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
    tags = np.repeat(text_tags[:-1], np.diff(offsets))

    distinct = np.empty(0, np.uint32)
    for start in range(0, len(tags), 2 * CHUNK_BYTES):
        chunk = slice(start, start + 2 * CHUNK_BYTES)
        chunk_windows = windows[chunk].copy()
        hashes = [distinct]
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes.append(
                (chunk_windows >> 8 * shift) * np.uint32(0x9E3779B1)
                >> 32 - _NGRAM_HASH_BITS
                | tags[chunk]
            )
        ngrams = np.sort(np.concatenate(hashes))
        distinct = ngrams.compress(np.concatenate([[True], ngrams[1:] != ngrams[:-1]]))
    return (distinct & (1 << _NGRAM_HASH_BITS) - 1).view(np.int32), np.searchsorted(
        distinct, text_tags
    )


def _build_ngram_index(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup table from an n-gram hash to its 1-based position in ``ngrams``, or 0 if absent."""
    index = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
    index[ngrams] = np.arange(1, len(ngrams) + 1)
    return index


@dataclass(frozen=True)
class _Landmarks:
    """The landmarks' bit-packed presence matrix: a leading row of zeros, then one row per n-gram."""

    grams: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ngram_sets: list[np.ndarray]) -> "_Landmarks":
        vocabulary = np.unique(np.concatenate(ngram_sets))
        index = _build_ngram_index(vocabulary)
        bits = np.zeros((len(vocabulary) + 1, -(-len(ngram_sets) // 8)), np.uint8)
        for landmark, ngrams in enumerate(ngram_sets):
            bits[index[ngrams], landmark // 8] |= 128 >> landmark % 8
        return cls(vocabulary, bits, np.sqrt([len(ngrams) for ngrams in ngram_sets]))

    def kernel(self, ngram_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        index = _build_ngram_index(self.grams)
        overlaps = [
            np.unpackbits(self.bits[index[ngrams]], axis=1, count=len(self.norms)).sum(
                0, dtype=np.int32
            )
            / len(ngrams) ** 0.5
            for ngrams in ngram_sets
        ]
        return np.array(overlaps) / self.norms


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has one row per landmark n-gram in ``grams`` and one column per language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def prediction(self, spark: SparkSession) -> Column:
        """Classify the ``text`` column into a struct of ``lang_pred`` and its regression ``score``, clipped to 0..1.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the
        model has no languages. Ties go to the first language in code point order.
        """
        broadcast = spark.sparkContext.broadcast((self.grams, self.weights))
        labels = [UNDETERMINED, *self.languages]

        @F.arrow_udf("lang_pred string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = _build_ngram_index(broadcast.value[0])
            weights = np.pad(broadcast.value[1], ((1, 0), (0, 0)))
            for texts in batches:
                scores = np.full((len(texts), len(labels)), -np.inf)
                for chunk in slice_texts(texts):
                    ngrams, offsets = _extract_distinct_ngrams(texts[chunk])
                    products = sum_lists(
                        weights.take(index.take(ngrams), axis=0), offsets
                    )
                    scores[chunk, 1:] = products / np.sqrt(np.diff(offsets))[:, None]
                scores[
                    ~pc.match_substring_regex(texts, r"\pL").to_numpy(
                        zero_copy_only=False
                    )
                ] = -np.inf
                best_label = pa.array(labels).take(scores.argmax(1))
                best_score = scores.max(1).clip(0, 1).round(4)
                yield pa.StructArray.from_arrays(
                    [best_label, best_score], ["lang_pred", "score"]
                )

        return predict(sanitized_text())


def _sample_by_language(
    labelled: DataFrame, texts_per_language: int, max_texts: int
) -> DataFrame:
    """Sample distinct texts in hash order, round-robin across languages, with ``lang`` and per-language ``rank``."""
    texts = labelled.select("lang", sanitized_text().alias("text")).filter(
        F.col("lang").isNotNull()
    )
    texts = texts.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("lang", "text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    hashes = texts.select("lang", "draw").distinct()
    # Rank only about twice as many texts as needed, so that a large language does not skew a single task.
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 2 * texts_per_language + 50
    ranked = (
        join_skewed(hashes, hashes.groupBy("lang").count(), "lang")
        .filter(is_candidate)
        .select("draw", rank.alias("rank"))
    )
    sampled = (
        ranked.filter(F.col("rank") <= texts_per_language)
        .orderBy("rank", "draw")
        .limit(max_texts)
    )
    return texts.join(F.broadcast(sampled), "draw").distinct()


def _add_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        ngrams, offsets = _extract_distinct_ngrams(batch["text"])
        ngram_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ngrams)
        yield batch.select(["lang", "rank", "draw"]).append_column("grams", ngram_lists)


def _get_ngram_sets(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [ngrams.values.to_numpy() for ngrams in rows["grams"]]


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    max_texts: int = 100_000,
    num_landmarks: int = 512,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``. Rows where either is null, or the text has no letters, are ignored.

    Training uses at most ``texts_per_language`` distinct full texts per language and ``max_texts``
    in total, so that neither a large language nor a heavily duplicated text dominates. The first
    ``num_landmarks`` of them, also taken round-robin across languages, form the model's basis.
    """
    with Workspace(labelled.sparkSession) as workspace:
        texts = _sample_by_language(labelled, texts_per_language, max_texts)
        features = texts.mapInArrow(
            _add_ngrams, "lang string, rank int, draw long, grams array<int>"
        )
        sample = workspace.materialize(features)
        languages = sorted(
            row["lang"] for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                [], np.empty(0, np.int32), np.empty((0, 0), np.float32)
            )
        landmark_sets = _get_ngram_sets(
            sample.orderBy("rank", "draw").limit(num_landmarks).toArrow()
        )
        basis = _Landmarks.of(landmark_sets)

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            kernel = basis.kernel(_get_ngram_sets(batch))
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            return kernel.T @ np.hstack([kernel, targets])

        gram_matrix, moments = np.hsplit(
            sum_over_batches(sample, compute_normal_equations), [len(landmark_sets)]
        )

    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(landmark_sets))
    is_significant = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    system = whitening.T @ gram_matrix @ whitening + ridge * np.eye(
        is_significant.sum()
    )
    coefficients = whitening @ np.linalg.solve(system, whitening.T @ moments)

    weights = np.zeros((len(basis.grams), len(languages)))
    for ngrams, coefficient, norm in zip(landmark_sets, coefficients, basis.norms):
        weights[np.searchsorted(basis.grams, ngrams)] += coefficient / norm
    return LanguageModel(languages, basis.grams, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates, using only its full text."""
    return docs.select(
        "doc_id", model.prediction(docs.sparkSession).alias("found")
    ).select("doc_id", "found.*")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for one of the model's languages.

    Texts that are null or have no letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    scored = docs.select(
        F.struct("*").alias("doc"),
        model.prediction(docs.sparkSession)["score"].alias("score"),
    )
    return scored.filter(F.col("score") >= max(min_score, 1e-9)).select("doc.*")
