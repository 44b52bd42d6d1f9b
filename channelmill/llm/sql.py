"""DuckDB equivalents of the parts of the corpus queries expressible in SQL. Requires a ``documents`` view."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Water-filling: sources reach their caps in order of cap per unit weight, so the final allocation per
# unit weight is the maximum over every possible number of capped sources.
MIX_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
shares AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS share
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(share) FROM shares))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# Requires a ``training`` view with the ``doc_id`` of each training document. A space represents the end token.
UNIGRAM_SCORES = f"""
WITH lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, ' ')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS uses FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 0.1) / (train_tokens + 0.1 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
"""
