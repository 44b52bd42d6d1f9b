"""Positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents.

The corpus is modelled as a mixture of positive (high-quality) texts, distributed like the trusted
ones, and negative texts. The class prior is estimated first. A linear model over surface features
then minimises the non-negative PU risk of Kiryo et al. (2017) with the sigmoid loss. Both fits are
full-batch: every iteration aggregates over all documents, without sampling.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.llm.arrays import (
    to_list_array,
    get_bytes_and_offsets,
    sum_lists,
    mix64,
    owners,
    slice_texts,
)
from channelmill.llm.documents import sanitized_text
from channelmill.llm.sums import sum_over_batches
from channelmill.llm.words import Words, is_letter, is_not_space
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed
from channelmill.sources.scratch import materialize

log = logging.getLogger(__name__)

_SENTENCE_ENDS = b".?"
_PROSE_MARKS = b".,;:?'\"()-"
_LOGIT_CUTS = np.linspace(-25, 15, 2001)
_BIN_ERROR_PROBABILITY = 0.1
# Positives are labelled at random, so the ranking fit sees more label noise and needs stronger regularisation.
_RANKING_RIDGE = 30

# Maps a batch's features and trusted flags to a matrix that can be summed across batches.
_Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Maps model parameters to the objective value and a proposed descent step.
_Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the elements of each list that duplicate an earlier one. Assumes fewer than 2 ** 16 texts per chunk."""
    keys = np.sort(owners(offsets).view(np.uint64) << 48 | mix64(hashes) >> 16)
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 48).view(np.int64),
        minlength=len(offsets) - 1,
    )


def extract_surface_features(texts: pa.Array) -> np.ndarray:
    """Compute character-class, word-class and repetition ratios, plus length features, for each text in a chunk."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    non_space_mask = is_not_space(data)
    letter_mask = is_letter(data)
    digit_mask = data - 48 < 10
    symbol_mask = non_space_mask & ~(
        letter_mask | digit_mask | _is_any_of(data, _PROSE_MARKS)
    )
    words = Words.split(data, byte_offsets, non_space_mask)
    lengths = words.byte_ends - words.byte_starts
    last_bytes = words.byte_ends - 1
    repeats_previous = np.zeros(len(lengths) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds] = False
    word_count = np.maximum(words.counts, 1)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), byte_offsets)
        ) / np.maximum(np.diff(byte_offsets), 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_lists(mask.astype(np.int64), words.bounds) / word_count

    return np.column_stack(
        [
            byte_fraction(data - 65 < 26),
            byte_fraction(digit_mask),
            byte_fraction(symbol_mask),
            byte_fraction(data == 10),
            word_fraction(symbol_mask[last_bytes]),
            word_fraction(~letter_mask[words.byte_starts]),
            word_fraction(_is_any_of(data[last_bytes], _SENTENCE_ENDS)),
            word_fraction(lengths <= 3),
            word_fraction(lengths > 20),
            word_fraction(repeats_previous[:-1]),
            _count_duplicates(words.hashes, words.bounds) / word_count,
            _count_duplicates(*words.shingles(words.bounds[:-1], words.bounds[1:], 3))
            / word_count,
            1 / np.sqrt(word_count),
            words.counts == 0,
        ]
    )


def _features_column() -> Column:
    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.vstack(
                [extract_surface_features(texts[chunk]) for chunk in slice_texts(texts)]
            ).astype(np.float32)
        )

    return extract_features(sanitized_text())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class QualityModel:
    """Linear model with a weight per surface feature, an intercept and the positive class ``prior`` used to fit it."""

    weights: list[float]
    intercept: float
    prior: float

    def score(self, features: Column | None = None) -> Column:
        """Return a quality score from 0 to 1 for the ``text`` column. Texts without words score 0."""

        def score_features(values: Column) -> Column:
            terms = (
                weight * values[index] for index, weight in enumerate(self.weights)
            )
            probability = F.round(
                1 / (1 + F.exp(-sum(terms, F.lit(self.intercept)))), 6
            )
            return F.when(F.element_at(values, -1) > 0, 0.0).otherwise(probability)

        return score_features(_features_column() if features is None else features)


def _make_mean_aggregator(
    examples: DataFrame, num_examples: int
) -> Callable[[_Statistic], np.ndarray]:
    """Return a function that averages a statistic over all examples, appending a bias column to the features."""

    def compute_mean(statistic: _Statistic) -> np.ndarray:
        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            return statistic(
                np.column_stack([features, np.ones(len(batch))]), is_trusted
            )

        return sum_over_batches(examples, aggregate_batch) / num_examples

    return compute_mean


def _minimise(
    objective: _Objective, params: np.ndarray, tolerance: float, max_passes: int
) -> np.ndarray:
    """Take the steps proposed by ``objective`` until convergence, halving any step that does not reduce the loss."""
    loss, step = objective(params)
    for _ in range(max_passes):
        new_loss, new_step = objective(params + step)
        if abs(new_loss - loss) < tolerance:
            return params + step if new_loss < loss else params
        if new_loss < loss:
            params = params + step
            loss = new_loss
            step = new_step
        else:
            step = step / 2
    log.warning("The quality model has not settled after %d passes.", max_passes)
    return params


def _make_logistic_objective(
    compute_mean: Callable[[_Statistic], np.ndarray], penalty: np.ndarray
) -> _Objective:
    """Build the trusted vs. unlabelled logistic regression objective, with Newton steps, to rank texts by quality."""

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_batch_stats(
            features: np.ndarray, is_trusted: np.ndarray
        ) -> np.ndarray:
            logits = features @ params
            probs = _sigmoid(logits)
            loss = (np.logaddexp(0, logits) - is_trusted * logits).sum()
            hessian = features.T * (probs * (1 - probs)) @ features
            return np.vstack(
                [np.full(len(params), loss), (probs - is_trusted) @ features, hessian]
            )

        loss, gradient, *hessian = compute_mean(compute_batch_stats)
        step = -np.linalg.solve(hessian + np.diag(penalty), gradient + penalty * params)
        return loss[0] + penalty @ params**2 / 2, step

    return evaluate


def _compute_tail_fractions(
    compute_mean: Callable[[_Statistic], np.ndarray], params: np.ndarray
) -> np.ndarray:
    """Return the fractions of trusted texts and of all texts that score above each logit threshold."""

    def compute_histograms(features: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        bins = _LOGIT_CUTS[1:].searchsorted(features @ params)
        return np.vstack(
            [
                np.bincount(subset, minlength=len(_LOGIT_CUTS))
                for subset in (bins[is_trusted], bins)
            ]
        ).astype(float)

    tail_mass = compute_mean(compute_histograms)[:, ::-1].cumsum(1)[:, ::-1]
    return tail_mass / tail_mass[:, :1]


def _estimate_best_bin_prior(
    trusted_tail: np.ndarray,
    overall_tail: np.ndarray,
    num_trusted: int,
    num_examples: int,
) -> float:
    """Estimate the positive class prior with best bin estimation (Garg et al., 2021).

    At any threshold, the ratio of the overall tail fraction to the trusted tail fraction is an upper
    bound on the prior. Use the threshold that minimises the upper confidence bound of that ratio.
    """
    margin = np.sqrt(np.log(4 / _BIN_ERROR_PROBABILITY) / 2) * (
        num_trusted**-0.5 + num_examples**-0.5
    )
    best_bin = np.argmin((overall_tail + margin) / np.maximum(trusted_tail, 1e-12))
    return min(float(overall_tail[best_bin] / trusted_tail[best_bin]), 1.0)


def _make_non_negative_risk_objective(
    compute_mean: Callable[[_Statistic], np.ndarray],
    penalty: np.ndarray,
    prior: float,
    trusted_fraction: float,
) -> _Objective:
    """Build the objective ``prior * false negative loss + max(0, false positive loss)``, with Gauss-Newton steps.

    The false positive loss is the mean score over all texts minus the contribution of positives. A
    step reduces that term only as far as zero, because going negative would reward overfitting.
    """

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_batch_stats(
            features: np.ndarray, is_trusted: np.ndarray
        ) -> np.ndarray:
            probs = _sigmoid(features @ params)
            gradients = features * (probs * (1 - probs))[:, None]
            weights = np.vstack(
                [
                    is_trusted * prior / trusted_fraction,
                    1 - is_trusted * prior / trusted_fraction,
                ]
            )
            return np.vstack(
                [
                    np.outer(weights @ probs, np.ones(len(params))),
                    weights @ gradients,
                    gradients.T @ features,
                ]
            )

        true_pos, false_pos, true_pos_grad, false_pos_grad, *hessian = compute_mean(
            compute_batch_stats
        )
        inv_hessian = np.linalg.inv(hessian + np.diag(penalty))
        base_step = inv_hessian @ (true_pos_grad - penalty * params)
        correction = inv_hessian @ false_pos_grad
        multiplier = np.clip(
            (false_pos[0] + false_pos_grad @ base_step)
            / max(false_pos_grad @ correction, 1e-300),
            0,
            1,
        )
        return (
            prior - true_pos[0] + max(0, false_pos[0]) + penalty @ params**2 / 2,
            base_step - multiplier * correction,
        )

    return evaluate


def _fit(
    examples: DataFrame,
    prior: float | None,
    ridge: float,
    tolerance: float,
    max_passes: int,
) -> QualityModel:
    num_examples, num_trusted = examples.agg(
        F.count("*"), F.count_if("trusted")
    ).first()
    if num_trusted in (0, num_examples):
        return QualityModel(
            [], 10.0 if num_trusted else 0.0, 1.0 if num_trusted else 0.5
        )
    compute_mean = _make_mean_aggregator(
        examples.select("features", "trusted"), num_examples
    )
    first_moment, second_moment = compute_mean(
        lambda features, _: np.vstack([features.sum(0), (features**2).sum(0)])
    )
    # Scale the L2 penalty by feature variance, smoothed for near-constant features. Small corpora get a larger penalty.
    penalty = (ridge + 0.2 / num_examples) * (second_moment - first_moment**2 + 0.01)
    penalty[-1] /= 100

    trusted_fraction = num_trusted / num_examples
    initial_params = np.append(
        np.zeros(len(penalty) - 1), np.log(num_trusted / (num_examples - num_trusted))
    )
    logistic_objective = _make_logistic_objective(
        compute_mean, _RANKING_RIDGE * trusted_fraction * penalty
    )
    ranking_params = _minimise(
        logistic_objective, initial_params, tolerance * trusted_fraction, max_passes
    )
    trusted_tail, overall_tail = _compute_tail_fractions(compute_mean, ranking_params)
    prior = prior or _estimate_best_bin_prior(
        trusted_tail, overall_tail, num_trusted, num_examples
    )

    # The sigmoid loss is non-convex, so warm-start from the ranking model at its lowest-risk threshold.
    risks = prior * (1 - trusted_tail) + np.maximum(
        overall_tail - prior * trusted_tail, 0
    )
    ranking_params[-1] -= np.median(_LOGIT_CUTS[risks <= risks.min() + 0.01])
    risk_objective = _make_non_negative_risk_objective(
        compute_mean, penalty, prior, trusted_fraction
    )
    *weights, intercept = _minimise(
        risk_objective, 2 * ranking_params, tolerance, max_passes
    ).tolist()
    return QualityModel(weights, intercept, prior)


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = 1e-4,
    tolerance: float = 1e-4,
    max_passes: int = 100,
) -> tuple[DataFrame, QualityModel]:
    """Fit a model from the ``doc_id`` values in ``trusted``. Return each row's ``doc_id`` and ``score``, and the model.

    A document's score depends only on its full text. If ``prior`` is omitted, the fraction of
    high-quality texts is estimated, assuming that the trusted documents are a random sample of them.

    Null and empty texts score 0. Duplicate rows are each counted and scored, and rows with a null id
    are unlabelled. Non-empty texts score 0.5 if no document is trusted, and nearly 1 if all are.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("The prior is a share above 0 and at most 1.")
    labels = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    labelled_features = join_skewed(
        docs.select("doc_id", _features_column().alias("features")),
        labels,
        "doc_id",
        "left",
    )
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.materialize(labelled_features.fillna({"trusted": False}))
        model = _fit(examples, prior, ridge, tolerance, max_passes)
        return (
            materialize(
                examples.select("doc_id", model.score(F.col("features")).alias("score"))
            ),
            model,
        )
