"""Comment spam classifier trained on moderator verdicts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.text import author, words
from channelmill.functions.times import parse_publish_time
from channelmill.learning.models import fit_and_reload, is_held_out
from channelmill.sources.scratch import Scratch

NUM_FEATURES = 2**17
# L2 penalty relative to the summed loss, so its effect shrinks as the training set grows.
REGULARISATION_STRENGTH = 3


def get_majority_labels(verdicts: DataFrame) -> DataFrame:
    """Return each moderated comment's ``label`` by majority vote of its verdicts, or null on a tie."""
    vote_margin = F.count_if("is_spam") - F.count_if(~F.col("is_spam"))
    return verdicts.groupBy("comment_id").agg(
        F.when(vote_margin != 0, vote_margin > 0).alias("label")
    )


def _extract_feature_tokens() -> Column:
    """Return a comment's words plus tokens for its author, its length bucket and the presence of a link."""
    text = F.col("comment_text")
    metadata_tokens = F.array(
        F.concat(F.lit("author:"), author()),
        F.concat(F.lit("length:"), F.floor(F.log2(F.length(text) + 1)).cast("string")),
        F.when(text.rlike(r"(?i)https?://|www\."), "has:link"),
    )
    return F.concat(words(text), F.array_compact(metadata_tokens))


def score_comments(
    comments: DataFrame,
    verdicts: DataFrame,
    model_path: str | None = None,
    max_iterations: int = 200,
) -> DataFrame:
    """Fit a logistic regression on the labelled comments outside the holdout set, and score all comments.

    Feature hashing gives the model a fixed size and avoids a vocabulary. If the training set has
    fewer than two classes, no model is fitted and every comment gets the same score.
    """
    held_out = is_held_out(parse_publish_time("comment_published_date")).alias(
        "held_out"
    )
    examples = comments.select("comment_id", held_out, "comment_text", "comment_author")
    labels = get_majority_labels(verdicts)
    labelled = examples.filter("NOT held_out").join(labels.dropna(), "comment_id")

    with Scratch(comments.sparkSession) as scratch:
        training, counts = scratch.measure(
            labelled.select(
                _extract_feature_tokens().alias("clues"),
                F.col("label").cast("double").alias("is_spam"),
            ),
            comments=F.count("*"),
            spam=F.count_if(F.col("is_spam") == 1),
        )
        if 0 < counts["spam"] < counts["comments"]:
            stages = [
                HashingTF(
                    inputCol="clues",
                    outputCol="features",
                    numFeatures=NUM_FEATURES,
                    binary=True,
                ),
                LogisticRegression(
                    labelCol="is_spam",
                    regParam=REGULARISATION_STRENGTH / counts["comments"],
                    standardization=False,
                    maxIter=max_iterations,
                    tol=1e-4,
                ),
            ]
            model = fit_and_reload(stages, training, model_path)
            scored = model.transform(
                examples.withColumn("clues", _extract_feature_tokens())
            )
            score = vector_to_array(F.col("probability"))[1]
        else:
            scored, score = examples, F.lit(
                (counts["spam"] + 1) / (counts["comments"] + 2)
            )

    scores = scored.select("comment_id", "held_out", score.alias("spam_score"))
    return scores.join(labels, "comment_id", "left").select(
        "comment_id", "label", "held_out", "spam_score"
    )
