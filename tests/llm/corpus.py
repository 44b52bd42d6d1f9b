"""Builders for small corpora, and reference implementations of text comparisons. All texts are synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc doc_key score size count copy place item kept lines novel links label leaks offset block "
    "target weight words features length rank draw set_id tokens start end fingerprint removed_lines"
).split()

_SYLLABLES = {
    "en": "th er on an ing wh ea ou tion ly".split(),
    "de": "sch ung keit ei ch tz pf ä ö ver".split(),
    "ru": "ов ни ст ра ко ть ия жи да ше".split(),
}


def generate_words(seed, count: int, lang: str = "en") -> list[str]:
    """Generate pseudo-words that resemble ``lang``. Different seeds give different words."""
    rng = random.Random(f"{lang} {seed}")
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(seed, count: int, lang: str = "en") -> str:
    return " ".join(generate_words(seed, count, lang))


def edited(text: str, seed, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` tuples, optionally followed by language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return table(spark, DOCUMENT_SCHEMA, full_rows).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


LONG_TEXT = "\n".join(generate_text(f"long {line}", 100) for line in range(600))
# Nulls in every column, empty and very long texts and words, duplicate rows, and one id with two texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\n", "de", None),
    (4, generate_text("twice", 60), "en", "web"),
    (4, generate_text("twice", 60), "en", "web"),
    (5, generate_text("one id", 60, "de"), "de", None),
    (5, generate_text("two texts", 60, "ru"), "ru", "books"),
    (None, generate_text("no id", 60), "en", "books"),
    (None, None, None, None),
    (6, LONG_TEXT, "en", "web"),
    (7, "x" * 70_000, None, "web"),
    (8, "12 345 !!! \x00 😀", "en", ""),
    (-(2**63), generate_text("lowest", 45), "en", "web"),
    (2**63 - 1, generate_text("twice", 60), "en", "books"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> frozenset[tuple]:
    words = split_words((text or "").lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left or right else 0.0


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
