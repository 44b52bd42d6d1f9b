"""Search, hashtag trends and keyword extraction over video titles and descriptions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.functions.numbers import zero_if_null
from channelmill.functions.text import extract_hashtags, words
from channelmill.functions.times import month_number, month_of
from channelmill.operators.joins import join_skewed
from channelmill.operators.ranking import top_per_group
from channelmill.sources.scratch import materialize
from channelmill.warehouse.relations import dated_videos, with_channel


def _tokenize_queries(
    spark: SparkSession, queries: Sequence[str]
) -> dict[str, list[str]]:
    """Map each query to its distinct terms, using the same tokenizer as for the video text."""
    terms = F.array(*(F.array_distinct(words(F.lit(query))) for query in queries))
    return dict(zip(queries, spark.range(1).select(terms).first()[0]))


def search(videos: DataFrame, queries: Sequence[str], count: int = 10) -> DataFrame:
    """Return the top videos for each query, requiring every term to appear in the title or description.

    Results are ranked by the number of terms in the title, then by views. All queries are evaluated
    in a single scan. Text is tokenized only if it contains all of a query's terms as substrings.
    """
    terms_by_query = _tokenize_queries(videos.sparkSession, queries)
    if (
        isinstance(queries, str)
        or not terms_by_query
        or not all(terms_by_query.values())
    ):
        raise ValueError("Give a list of searches that each have at least one word.")

    def build_match_expr(query: str, terms: list[str]) -> Column:
        has_substrings = reduce(and_, map(F.col("text").contains, terms))
        has_all_terms = has_substrings & (
            F.size(F.array_except(F.lit(terms), words(F.col("text")))) == 0
        )
        title_hits = F.size(F.array_intersect(F.lit(terms), words(F.col("video_name"))))
        return F.when(
            has_all_terms,
            F.struct(F.lit(query).alias("search_text"), title_hits.alias("title_hits")),
        )

    hits = F.array_compact(
        F.array(
            *(build_match_expr(query, terms) for query, terms in terms_by_query.items())
        )
    )
    matches = videos.withColumn(
        "text", F.lower(F.concat_ws(" ", "video_name", "video_description"))
    ).select("video_id", "video_name", "view_count", F.inline(hits))
    order_by = [F.desc("title_hits"), F.desc_nulls_last("view_count"), "video_id"]
    return top_per_group(matches, ["search_text"], order_by, count).select(
        "search_text", "place", "video_id", "video_name", "title_hits", "view_count"
    )


def compute_hashtag_trends(videos: DataFrame) -> DataFrame:
    """Compute monthly video and view counts per hashtag, with the month-over-month change in video count."""
    monthly = (
        dated_videos(videos.filter(F.col("video_description").contains("#")))
        .withColumn("hashtag", F.explode(extract_hashtags(F.col("video_description"))))
        .groupBy("hashtag", month_of(F.col("published")).alias("publish_month"))
        .agg(
            F.count("*").alias("video_count"),
            zero_if_null(F.sum("view_count")).alias("view_count"),
        )
    )
    prev_month_window = (
        Window.partitionBy("hashtag")
        .orderBy(month_number(F.col("publish_month")))
        .rangeBetween(-1, -1)
    )
    return monthly.withColumn(
        "video_change",
        F.col("video_count")
        - zero_if_null(F.sum("video_count").over(prev_month_window)),
    )


def extract_channel_keywords(
    channels: DataFrame, videos: DataFrame, count: int = 5
) -> DataFrame:
    """Return each channel's top title keywords by TF-IDF, treating each channel as a document.

    Channels that share a playlist have the same terms, so scores are computed per playlist, with
    document counts weighted by the playlist's number of channels.
    """
    channels_per_playlist = channels.groupBy("playlist_id").agg(
        F.count("*").alias("owners")
    )
    word_counts = (
        videos.select(
            "playlist_id", F.explode(words(F.col("video_name"))).alias("word")
        )
        .groupBy("playlist_id", "word")
        .agg(F.count("*").alias("uses"))
    )
    term_freqs = materialize(
        join_skewed(word_counts, channels_per_playlist, "playlist_id")
    )
    channel_count = (
        term_freqs.select("playlist_id", "owners")
        .distinct()
        .agg(F.sum("owners"))
        .scalar()
    )
    doc_freqs = term_freqs.groupBy("word").agg(F.sum("owners").alias("channels_using"))
    scored = join_skewed(term_freqs, doc_freqs, "word").withColumn(
        "score", F.col("uses") * F.log(channel_count / F.col("channels_using"))
    )
    # Round so that mathematically equal scores, such as 2 ln 3 and ln 9, tie despite floating-point error.
    top_keywords = top_per_group(
        scored, ["playlist_id"], [F.round("score", 9).desc(), "word"], count
    )
    return with_channel(top_keywords, channels).select(
        "channel_id", "place", "word", "uses", "score"
    )
