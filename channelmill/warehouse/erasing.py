"""Erase comments by the given authors from flat and nested tables. Names and ids must match exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.lake.snapshots import LAKE_ORDER, extract_comment_snapshots
from channelmill.operators.joins import join_skewed

_ERASURE_KEY_COLUMNS = ("comment_id", "comment_author")


def find_comment_ids_by_authors(
    lake: DataFrame, comments: DataFrame, authors: DataFrame
) -> DataFrame:
    """Return each distinct ``comment_id`` attributed to one of the authors in the lake or the stored comments."""
    comment_authors = (
        extract_comment_snapshots(lake)
        .select(*_ERASURE_KEY_COLUMNS)
        .union(comments.select(*_ERASURE_KEY_COLUMNS))
        .dropna()
    )
    return (
        join_skewed(comment_authors, authors, "comment_author", "left_semi")
        .select("comment_id")
        .distinct()
    )


def erase_from_comments(
    comments: DataFrame, authors: DataFrame, comment_ids: DataFrame
) -> DataFrame:
    """Filter out stored comments that match by id or, if their id is null, by author."""
    retained_with_id = join_skewed(
        comments.filter("comment_id IS NOT NULL"),
        comment_ids,
        "comment_id",
        "left_anti",
    )
    return retained_with_id.unionByName(
        join_skewed(
            comments.filter("comment_id IS NULL"),
            authors,
            "comment_author",
            "left_anti",
        )
    )


def erase_from_quarantine(quarantine: DataFrame, authors: DataFrame) -> DataFrame:
    """Filter out quarantined snapshots of comments by the given authors."""
    with_author = quarantine.withColumn(
        "comment_author", F.get_json_object("snapshot", "$.comment_author")
    )
    return join_skewed(with_author, authors, "comment_author", "left_anti").drop(
        "comment_author"
    )


def _remove_erased_comments(video: Column, video_pos: Column) -> Column:
    comments = video["comments"]
    erased_positions = F.try_element_at("erased", video_pos)
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(comments) - 1), erased_positions
    )
    retained_comments = F.transform(
        retained_positions, lambda position: comments[position]
    )
    return F.when(erased_positions.isNull(), video).otherwise(
        video.withField("comments", retained_comments)
    )


def erase_from_documents(
    lake: DataFrame, authors: DataFrame, comment_ids: DataFrame
) -> DataFrame:
    """Remove comments that match the given distinct authors or ids, leaving the rest of each document unchanged.

    Only array positions are collected per document, which avoids rebuilding comments from flattened rows.
    """
    comment_positions = extract_comment_snapshots(lake).select(
        *LAKE_ORDER, *_ERASURE_KEY_COLUMNS
    )
    for erasure_keys, column in (
        (authors, "comment_author"),
        (comment_ids, "comment_id"),
    ):
        comment_positions = join_skewed(
            comment_positions,
            erasure_keys.withColumn(f"{column}_listed", F.lit(True)),
            column,
            "left",
        )
    erased_positions = (
        comment_positions.filter("comment_author_listed OR comment_id_listed")
        .groupBy("harvest_id", "video_pos")
        .agg(F.collect_set("comment_pos").alias("positions"))
        .groupBy("harvest_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("video_pos", "positions"))
            ).alias("erased")
        )
    )
    with_erased_positions = join_skewed(lake, erased_positions, "harvest_id", "left")
    return with_erased_positions.withColumn(
        "videos", F.transform("videos", _remove_erased_comments)
    ).drop("erased")
