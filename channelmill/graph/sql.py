"""DuckDB reference queries for the graph analyses with exact results. Tests compare Spark output against these."""

from channelmill.functions.sql import plain_text
from channelmill.reports.sql import PAIRS

LINKS_CTE = f"""
links AS MATERIALIZED (
    SELECT DISTINCT source, target FROM (
        SELECT channel_id AS source,
               regexp_extract(unnest(string_split(video_description, '/channel')[2:]), '^/([A-Za-z0-9_-]+)', 1)
                   AS target
        FROM {PAIRS}
    )
    WHERE target NOT IN (source, '') AND target IN (SELECT channel_id FROM stored_channels)
)"""

_ITERATION_CTES = ", ".join(f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT channel_id, links_in, links_out,
           (0.15 + 0.85 * coalesce(sum(score) FILTER (links_out = 0) OVER (), 0)) / count(*) OVER ()
               + 0.85 * coalesce(inflow, 0) AS score
    FROM scores_{step} LEFT JOIN (
        SELECT target AS channel_id, sum(score / links_out) AS inflow
        FROM links JOIN scores_{step} ON channel_id = source GROUP BY target
    ) USING (channel_id)
)""" for step in range(20))

LINK_RANK = f"""
WITH {LINKS_CTE},
scores_0 AS MATERIALIZED (
    SELECT channel_id, (SELECT count(*) FROM links WHERE target = channel_id) AS links_in,
           (SELECT count(*) FROM links WHERE source = channel_id) AS links_out, 1 / count(*) OVER () AS score
    FROM stored_channels
), {_ITERATION_CTES}
SELECT * FROM scores_20
"""

LINK_DISTANCE = f"""
WITH RECURSIVE {LINKS_CTE},
starts AS (SELECT channel_id FROM stored_channels ORDER BY subscribers DESC NULLS LAST, channel_id LIMIT 10),
reached (channel_id, hops, start_channel_id) USING KEY (channel_id) AS (
    SELECT channel_id, 0, channel_id FROM starts
    UNION ALL
    SELECT target, min(hops) + 1, min(start_channel_id) FROM reached JOIN links ON source = channel_id
    WHERE target NOT IN (SELECT channel_id FROM recurring.reached) GROUP BY target
)
SELECT * FROM reached
"""

COMMENT_RINGS = f"""
WITH RECURSIVE posts AS MATERIALIZED (
    SELECT DISTINCT comment_author, {plain_text("comment_text")} AS plain
    FROM stored_comments WHERE comment_author != '' AND length(plain) >= 30
),
ties AS MATERIALIZED (
    SELECT DISTINCT a.comment_author AS one, b.comment_author AS other
    FROM posts a JOIN posts b ON a.plain = b.plain AND a.comment_author != b.comment_author
),
connected (one, other) AS (
    SELECT one, one FROM ties GROUP BY one HAVING one < min(other)
    UNION
    SELECT c.one, t.other FROM connected c JOIN ties t ON t.one = c.other
)
SELECT other AS comment_author, min(one) AS ring_id, count(*) OVER (PARTITION BY min(one)) AS ring_size
FROM connected GROUP BY other
"""
