"""DuckDB expressions for the platform's data formats, shared by the reference queries used in tests."""


def parse_publish_time(column: str) -> str:
    """Return SQL that parses a publish time as a timestamp, or null if it is invalid."""
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z"
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') AND NOT starts_with({column}, '0000') "
        f"THEN try_cast(rtrim({column}, 'Z') AS TIMESTAMP) END"
    )


def counter(column: str) -> str:
    """Return SQL that parses a counter string as a bigint, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,18}}') THEN try_cast({column} AS BIGINT) END"


def all_counters_valid(*columns: str) -> str:
    """Return a SQL predicate that checks whether every counter is well-formed or null."""
    return " AND ".join(
        f"coalesce(regexp_full_match({column}, '[0-9]{{1,18}}'), true)"
        for column in columns
    )


def words(column: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return rf"regexp_extract_all(lower(coalesce({column}, '')), '[\p{{L}}\p{{M}}\p{{Nd}}]+')"


def plain_text(column: str) -> str:
    """Return SQL that lowercases text and normalizes its whitespace."""
    return rf"trim(regexp_replace(lower({column}), '[ \t\r\n]+', ' ', 'g'), ' ')"
