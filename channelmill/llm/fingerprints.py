"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), with built-in functions only.

Running prose is full of articles and auxiliary verbs, while menus and adverts have few. Each such
anchor and the chain of the next content words is a spot signature, so the set of signatures
describes what a page says and ignores what surrounds it. Sets are compared by Jaccard similarity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.llm.documents import sanitized_text
from channelmill.llm.expressions import let
from channelmill.llm.set_join import find_earlier_matches, materialize_token_sets
from channelmill.llm.workspace import Workspace
from channelmill.operators.joins import join_skewed
from channelmill.sources.scratch import materialize

# Articles and forms of "be" and "have" in English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the is are was were be been has have had
    der die das den dem des ein eine ist sind war hat
    le la les un une est sont ont
    el los las una es son
    """.split())
# Other frequent function words of the same languages, which chains skip.
FUNCTION_WORDS = frozenset("""
    and as at by for from in it not of on or that this to with
    als auch auf für im mit nicht sich und von zu
    au avec dans de du elle en et il par pas pour que qui sur
    al con del lo no para por se su y
    """.split())
_HEX_DIGITS = 12


@dataclass(frozen=True)
class SpotSigs:
    """How signatures are made: each anchor takes ``chain`` content words, ``distance`` content words apart."""

    anchors: frozenset[str] = ANCHORS
    skipped: frozenset[str] = FUNCTION_WORDS
    chain: int = 2
    distance: int = 1

    def _signatures(self, words: Column) -> Column:
        """The hashes of an array of words' signatures, or of the words themselves if it has no anchor."""
        common = sorted(self.anchors | self.skipped)

        def chains(content: Column, places: Column) -> Column:
            def signature(place: Column, common_before: Column) -> Column:
                steps = range(
                    self.distance - 1, self.chain * self.distance, self.distance
                )
                chain = (F.get(content, place - common_before + step) for step in steps)
                return F.when(
                    words[place].isin(sorted(self.anchors)),
                    F.xxhash64(words[place], *chain),
                )

            return F.array_compact(F.transform(places, signature))

        places = F.array_compact(
            F.transform(words, lambda word, place: F.when(word.isin(common), place))
        )
        spots = let(
            F.filter(words, lambda word: ~word.isin(common)),
            lambda content: chains(content, places),
        )
        plain = F.transform(words, lambda word: F.xxhash64(word))
        return let(
            spots, lambda found: F.when(F.size(found) > 0, found).otherwise(plain)
        )

    def fingerprint(self, text: Column) -> Column:
        """The distinct signatures of a whole text, as sorted hexadecimal numbers between spaces.

        Words are runs of letters and digits in any case. A null or wordless text has the empty fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        shown = F.transform(
            let(words, self._signatures),
            lambda hashed: F.hex(F.shiftrightunsigned(hashed, 64 - 4 * _HEX_DIGITS)),
        )
        return F.array_join(F.sort_array(F.array_distinct(shown)), " ")


def jaccard_similarity(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two fingerprints; 1 for two empty ones.

    Similarity cannot exceed the ratio of the two lengths. Where that is below ``at_least``, the
    result is 0 and the signatures are not compared.
    """

    def jaccard(pair: Column) -> Column:
        sizes = F.size(pair[0]), F.size(pair[1])
        overlap = let(
            F.size(F.array_intersect(pair[0], pair[1])),
            lambda shared: shared / (sum(sizes) - shared),
        )
        return F.when(
            F.least(*sizes) / F.greatest(*sizes) >= at_least, overlap
        ).otherwise(0.0)

    return let(F.array(F.split(left, " "), F.split(right, " ")), jaccard)


def match_fingerprints(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Add ``near_copy_of`` to stored rows with ``doc_id`` and ``fingerprint``: a lower id that is alike, or null.

    Every row that reaches the threshold with one of a lower id is found. Fingerprints are partitioned
    by their length, and only those in neighbouring partitions that share a rare signature are compared.
    Empty fingerprints and rows without an id match nothing.
    """
    prints = prints.withColumn("_digest", F.xxhash64("fingerprint"))
    place = F.struct("doc_id", "_digest").alias("place")
    signed = prints.filter("doc_id IS NOT NULL AND fingerprint != ''").select(
        place, F.col("fingerprint").alias("text"), F.col("_digest").alias("digest")
    )
    with Workspace(prints.sparkSession) as workspace:
        sets = materialize_token_sets(signed, workspace)
        matched = sets.join(
            find_earlier_matches(sets, threshold, workspace), "item", "left"
        )
        lowest = materialize(
            matched.selectExpr(
                "digest AS _digest", "coalesce(match, place).doc_id AS _lowest"
            )
        )
    near_copy_of = F.when(F.col("_lowest") < F.col("doc_id"), F.col("_lowest"))
    joined = join_skewed(prints, lowest, "_digest", "left")
    return joined.withColumn("near_copy_of", near_copy_of).drop("_digest", "_lowest")


def fingerprint_documents(
    docs: DataFrame, spots: SpotSigs = SpotSigs(), threshold: float = 0.8
) -> DataFrame:
    """For every row: ``doc_id``, its ``fingerprint`` and ``near_copy_of``. Repeated rows get the same result."""
    prints = materialize(
        docs.select("doc_id", spots.fingerprint(sanitized_text()).alias("fingerprint"))
    )
    return match_fingerprints(prints, threshold)
