"""Extraction of words, hashtags, channel links and authors from titles, descriptions and comments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
_HASHTAG_PATTERN = r"(?<![^ \t\r\n])#([\p{L}\p{M}\p{Nd}_]+)"
_CHANNEL_LINK_PATTERN = r"/channel(?=/([A-Za-z0-9_-]+))"
_WHITESPACE_PATTERN = r"[ \t\r\n]+"


def _extract_lowercase_matches(text: Column, pattern: str, group: int) -> Column:
    """Extract regex matches and lowercase each separately, because lowercasing Greek sigma is context-sensitive."""
    return F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group),
        F.lower,
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, marks and digits. Null yields an empty array."""
    return _extract_lowercase_matches(text, _WORD_PATTERN, 0)


def extract_hashtags(text: Column) -> Column:
    """Extract distinct lowercase hashtags without the ``#``. A hashtag must start the text or follow whitespace."""
    return F.array_distinct(_extract_lowercase_matches(text, _HASHTAG_PATTERN, 1))


def extract_linked_channel_ids(text: Column) -> Column:
    """Extract the distinct channel IDs that follow ``/channel/`` in the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_CHANNEL_LINK_PATTERN), 1))


def plain_text(text: Column) -> Column:
    """Lowercase text and normalize its whitespace for duplicate detection."""
    return F.trim(F.regexp_replace(F.lower(text), _WHITESPACE_PATTERN, " "))


def author() -> Column:
    """Return the comment author, or null if the name is missing or empty."""
    return F.nullif(F.col("comment_author"), F.lit(""))


def has_author() -> Column:
    """Check whether a comment has an author, using a predicate that can be pushed down to the file scan."""
    return F.col("comment_author") != ""
