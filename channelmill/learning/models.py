"""Shared ML utilities: the train/test split, clustering and model persistence."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

SEED = 7


def is_held_out(timestamp: Column) -> Column:
    """Return whether a row is in the held-out test set: those dated the 5th, 10th, ... 30th of a month."""
    return F.coalesce(F.dayofmonth(timestamp).isin(5, 10, 15, 20, 25, 30), F.lit(False))


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    """Log a warning if training stopped at the iteration limit instead of converging."""
    if iterations >= max_iterations:
        log.warning(
            "%s has not settled after %d iterations; raise max_iterations.",
            model_name,
            max_iterations,
        )


def fit_k_means(
    vectors: DataFrame,
    clusters: int,
    max_iterations: int = 100,
    tolerance: float = 0.005,
) -> KMeansModel:
    """Fit seeded k-means, using the row solver because the block solver fails with fewer points than clusters."""
    model = KMeans(
        k=clusters, seed=SEED, solver="row", maxIter=max_iterations, tol=tolerance
    ).fit(vectors)
    warn_if_not_converged("K-means", model.summary.numIter, max_iterations)
    return model


def fit_and_reload(
    stages: list, training_data: DataFrame, model_path: str | None
) -> PipelineModel:
    """Fit a pipeline, save it to a new path and reload it, so that scoring uses the persisted model."""
    path = model_path or new_scratch_path(training_data.sparkSession, "model")
    model = Pipeline(stages=stages).fit(training_data)
    if isinstance(last_stage := model.stages[-1], LogisticRegressionModel):
        warn_if_not_converged(
            "The logistic regression",
            last_stage.summary.totalIterations,
            last_stage.getMaxIter(),
        )
    model.save(path)
    return PipelineModel.load(path)
