"""DuckDB reference queries for the warehouse checks and export. The tests compare the Spark jobs with these."""

from channelmill.functions.sql import all_counters_valid
from channelmill.lake.sql import SNAPSHOT_CTES
from channelmill.schemas import SNAPSHOT_TABLES

INTEGRITY_VIOLATIONS = """
SELECT 'channel_without_playlist' AS problem, channel_id AS row_key, playlist_id AS ref_key
FROM stored_channels ANTI JOIN stored_playlists USING (playlist_id)
UNION ALL
SELECT 'channel_shares_playlist', channel_id, playlist_id FROM stored_channels c
WHERE EXISTS (FROM stored_channels o WHERE o.playlist_id = c.playlist_id AND o.channel_id != c.channel_id)
UNION ALL
SELECT 'playlist_without_channel', playlist_id, channel_id
FROM stored_playlists ANTI JOIN stored_channels USING (channel_id)
UNION ALL
SELECT 'playlist_owner_differs', p.playlist_id, channel_id
FROM stored_playlists p JOIN stored_channels c USING (channel_id) WHERE p.playlist_id IS DISTINCT FROM c.playlist_id
UNION ALL
SELECT 'video_without_channel', video_id, playlist_id FROM stored_videos ANTI JOIN stored_channels USING (playlist_id)
UNION ALL
SELECT 'comment_without_video', comment_id, video_id FROM stored_comments ANTI JOIN stored_videos USING (video_id)
"""

_VALIDATED_SNAPSHOTS = " UNION ALL BY NAME ".join(f"""
    SELECT '{spec.name}' AS table_name, {spec.key} AS row_key, *,
           row_key IS NOT NULL AND {all_counters_valid(*spec.counters) or "true"} AS usable,
           {spec.key} IN (SELECT {spec.key} FROM stored_{spec.name}) AS is_stored
    FROM lake_{spec.name}""" for spec in SNAPSHOT_TABLES)

QUARANTINE_LOSSES = f"""
WITH {SNAPSHOT_CTES}
SELECT table_name, row_key, harvest_id, video_pos, comment_pos,
       if(row_key IS NULL, 'missing_id', 'bad_counter') AS reason,
       (bool_or(usable OR is_stored) OVER (PARTITION BY table_name, row_key)) IS NOT TRUE AS lost
FROM ({_VALIDATED_SNAPSHOTS}) QUALIFY NOT usable
"""

VIDEOS_WITH_COMMENT_COUNTS = """
counted_videos AS (
    SELECT *, (SELECT count(*) FROM stored_comments m WHERE m.video_id = v.video_id) AS held FROM stored_videos v
)"""

COVERAGE = f"""
WITH {VIDEOS_WITH_COMMENT_COUNTS}
SELECT channel_id, total_videos AS reported_videos, count(video_id) AS videos_held,
       coalesce(sum(comment_count), 0)::BIGINT AS reported_comments, coalesce(sum(held), 0)::BIGINT AS comments_held,
       count(*) FILTER (held < comment_count) AS videos_short,
       videos_held / nullif(total_videos, 0) AS video_coverage,
       comments_held / nullif(reported_comments, 0) AS comment_coverage
FROM stored_channels LEFT JOIN counted_videos USING (playlist_id)
GROUP BY channel_id, total_videos
"""

VIDEO_DOCUMENTS = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY video_id ORDER BY comment_published_date DESC NULLS LAST, comment_id
    ) - 1 AS pos
    FROM stored_comments
),
comment_pages AS (
    SELECT video_id, pos // 5000 AS page_no,
           list(struct_pack(comment_id, comment_text, comment_author, comment_published_date) ORDER BY pos) AS page
    FROM numbered GROUP BY ALL
),
owners AS (
    SELECT playlist_id, list(struct_pack(channel_id, channel_name) ORDER BY channel_id) AS channels
    FROM stored_channels GROUP BY ALL
)
SELECT video_id, coalesce(page_no, 0)::INT AS page_no, video_name,
       coalesce(channels, []) AS channels, coalesce(page, []) AS comments
FROM stored_videos LEFT JOIN owners USING (playlist_id) LEFT JOIN comment_pages USING (video_id)
"""
