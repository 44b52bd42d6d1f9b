"""View count prediction from a video's channel, duration, title and age."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null, safe_divide
from channelmill.functions.text import words
from channelmill.functions.times import days_between
from channelmill.learning.models import fit_and_reload, is_held_out
from channelmill.operators.joins import join_skewed
from channelmill.sources.scratch import materialize
from channelmill.warehouse.relations import dated_videos


def _safe_log1p(value: Column) -> Column:
    return F.log1p(F.when(value >= 0, value))


def _with_channel_stats(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Join dated videos with known view counts to their channel's statistics and training-set aggregates."""
    examples = (
        dated_videos(videos.filter(F.col("view_count") >= 0))
        .withColumn("log_views", F.log1p("view_count"))
        .withColumn("held_out", is_held_out(F.col("published")))
        .withColumn("taught_views", F.when(~F.col("held_out"), F.col("log_views")))
    )
    training_stats = examples.groupBy("playlist_id").agg(
        F.sum("taught_views").alias("sibling_sum"),
        F.count("taught_views").alias("sibling_count"),
    )
    channel_stats = channels.groupBy("playlist_id").agg(
        *(
            F.avg(_safe_log1p(F.col(name))).alias(f"channel_{name}")
            for name in ("subscribers", "views", "total_videos")
        )
    )
    latest_published = examples.filter("NOT held_out").agg(F.max("published")).scalar()
    with_training_stats = join_skewed(
        examples.withColumn("newest", latest_published),
        training_stats,
        "playlist_id",
        "left",
    )
    return join_skewed(with_training_stats, channel_stats, "playlist_id", "left")


def _build_features() -> dict[str, Column]:
    """Build the feature columns by name. Nulls are imputed with 0 and flagged in missing-value indicators."""
    # Leave each training video out of its own channel's mean to avoid target leakage.
    other_video_count = zero_if_null(
        F.col("sibling_count") - F.col("taught_views").isNotNull().cast("int")
    )
    shrinkage_factor = other_video_count / (other_video_count + 1)
    title = F.col("video_name")
    log_duration = _safe_log1p(F.col("duration_seconds"))
    age_days = F.greatest(days_between(F.col("published"), F.col("newest")), F.lit(0.0))
    raw_features = {
        "sibling_views": shrinkage_factor
        * safe_divide(
            F.col("sibling_sum") - zero_if_null("taught_views"), other_video_count
        ),
        "age": F.log1p(age_days),
        "years": age_days / 365,
        "length": log_duration,
        "length_squared": log_duration * log_duration,
        "captions": F.col("caption_status") == "true",
        "title_words": F.log1p(F.size(words(title))),
        "title_shouts": (title == F.upper(title)) & (title != F.lower(title)),
        "title_asks": title.contains("?"),
        "title_digits": title.rlike("[0-9]"),
    }
    features = {"trust": shrinkage_factor}
    for name, value in raw_features.items():
        features |= {
            name: zero_if_null(value.cast("double")),
            f"no_{name}": value.isNull().cast("double"),
        }
    # Channel-level statistics matter most when the channel has few training videos.
    for name in ("channel_subscribers", "channel_views", "channel_total_videos"):
        value = zero_if_null(name)
        is_missing = F.col(name).isNull().cast("double")
        features |= {name: value, f"no_{name}": is_missing}
        features |= {
            f"{name}_alone": value * (1 - shrinkage_factor),
            f"no_{name}_alone": is_missing * (1 - shrinkage_factor),
        }
    return features


def predict_views(
    channels: DataFrame, videos: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Fit a ridge regression for ``ln(1 + views)`` and predict it for the held-out videos.

    Fitting takes a single pass over the training set. Engagement counts of held-out videos are never features.
    """
    features = _build_features()
    examples = materialize(
        _with_channel_stats(channels, videos).select(
            "video_id",
            "log_views",
            "held_out",
            *(value.alias(name) for name, value in features.items()),
        )
    )
    training = examples.filter("NOT held_out")
    held_out = examples.filter("held_out")
    if training.isEmpty():
        return held_out.select(
            "video_id", "log_views", F.lit(0.0).alias("predicted_log_views")
        )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(
            labelCol="log_views",
            predictionCol="predicted_log_views",
            regParam=0.002,
            solver="normal",
        ),
    ]
    predictions = fit_and_reload(stages, training, model_path).transform(held_out)
    return predictions.select("video_id", "log_views", "predicted_log_views")
