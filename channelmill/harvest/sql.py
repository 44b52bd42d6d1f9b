"""DuckDB SQL reference implementations of the harvest queries, used in tests to verify the Spark jobs."""

from channelmill.schemas import RESPONSE_KINDS

RESPONSE_CTES = ", ".join(f"""
{kind}_good AS (
    SELECT harvest_id, request_key, page_no, fetched_at,
           json_extract(page, '$.items[*]') AS items,
           json_extract_string(page, '$.nextPageToken') IS NOT NULL AS has_next
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM {kind}_responses)
    WHERE error IS NULL AND json_type(page, '$.items') = 'ARRAY'
),
{kind}_answers AS (
    SELECT * FROM {kind}_good
    QUALIFY row_number() OVER (PARTITION BY harvest_id, request_key, page_no ORDER BY fetched_at) = 1
)""" for kind in RESPONSE_KINDS)

ALL_RESPONSES = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, * FROM {kind}_responses" for kind in RESPONSE_KINDS
)

RECORD_CTES = f"""{RESPONSE_CTES},
channel_records AS (
    SELECT * FROM (
        SELECT harvest_id, request_key AS channel_id,
               items[1] ->> '$.snippet.title' AS channel_name,
               items[1] ->> '$.statistics.subscriberCount' AS subscribers,
               items[1] ->> '$.statistics.viewCount' AS views,
               items[1] ->> '$.snippet.description' AS description,
               items[1] ->> '$.statistics.videoCount' AS total_videos,
               items[1] ->> '$.contentDetails.relatedPlaylists.uploads' AS playlist_id,
               fetched_at
        FROM channel_answers WHERE page_no = 0
    ) WHERE COLUMNS(*) IS NOT NULL
),
playlist_items AS (
    SELECT harvest_id, request_key AS playlist_id, page_no, item_pos::INT AS item_pos,
           item ->> '$.contentDetails.videoId' AS video_id
    FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS item_pos FROM playlist_answers)
),
playlist_records AS (SELECT * EXCLUDE (page_no) FROM playlist_items WHERE page_no = 0 AND item_pos < 50),
video_items AS (
    SELECT harvest_id, request_key AS video_id, len(items) > 0 AS available, items[1] AS item,
           item ->> '$.snippet.title' AS video_name,
           item ->> '$.snippet.description' AS video_description,
           item ->> '$.snippet.publishedAt' AS published_at,
           item ->> '$.snippet.thumbnails.default.url' AS thumbnail,
           item ->> '$.contentDetails.duration' AS length,
           coalesce(json_type(item, '$.statistics') = 'OBJECT', false)
               AND (video_name || video_description || published_at || thumbnail || length) IS NOT NULL AS whole,
           regexp_extract(length, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?', ['h', 'm', 's']) AS unit,
           try_cast(concat('0', unit['h']) AS BIGINT) AS h,
           try_cast(concat('0', unit['m']) AS BIGINT) AS m,
           try_cast(concat('0', unit['s']) AS BIGINT) AS s
    FROM video_answers WHERE page_no = 0
),
video_records AS (
    SELECT harvest_id, video_id, video_name, video_description,
           coalesce(item ->> '$.statistics.commentCount', '0') AS video_statistics,
           video_statistics AS comment_count,
           coalesce(item ->> '$.statistics.viewCount', '0') AS view_count,
           coalesce(item ->> '$.statistics.likeCount', '0') AS like_count,
           coalesce(item ->> '$.statistics.favoriteCount', '0') AS favorite_count,
           published_at, printf('%02d:%02d:%02d', h, m, s) AS duration, 3600 * h + 60 * m + s AS duration_seconds,
           thumbnail, item ->> '$.contentDetails.caption' AS caption_status
    FROM video_items WHERE whole AND starts_with(length, 'PT')
)"""


def _build_reachable_pages_ctes(kind: str) -> str:
    """Build CTEs for each listing's reachable pages and its stop page: the first that is missing or final."""
    return f"""
{kind}_stops AS (
    SELECT harvest_id, request_key, min(page_no) AS stop_page, arg_min(has_next IS NOT NULL, page_no) AS ended
    FROM (
        SELECT harvest_id, request_key, unnest(range(greatest(max(page_no), 0) + 2))::INT AS page_no
        FROM {kind}_responses GROUP BY harvest_id, request_key
    )
    LEFT JOIN {kind}_answers USING (harvest_id, request_key, page_no)
    WHERE has_next IS NOT TRUE
    GROUP BY ALL
),
{kind}_pages AS (
    SELECT * FROM {kind}_answers JOIN {kind}_stops USING (harvest_id, request_key)
    WHERE page_no BETWEEN 0 AND stop_page
)"""


COMMENT_SELECT_LIST = """
    item ->> '$.snippet.topLevelComment.id' AS comment_id,
    item ->> '$.snippet.topLevelComment.snippet.textDisplay' AS comment_text,
    item ->> '$.snippet.topLevelComment.snippet.authorDisplayName' AS comment_author,
    item ->> '$.snippet.topLevelComment.snippet.publishedAt' AS comment_published_date,
    (comment_id || comment_text || comment_author || comment_published_date) IS NOT NULL AS whole"""

LISTING_CTES = f"""{RECORD_CTES}, {_build_reachable_pages_ctes("comment")},
comment_items AS (
    SELECT harvest_id, request_key AS video_id, page_no,
           (row_number() OVER (PARTITION BY harvest_id, request_key ORDER BY page_no, pos) - 1)::INT AS comment_pos,
           {COMMENT_SELECT_LIST}
    FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS pos FROM comment_pages)
),
first_gaps AS (
    SELECT harvest_id, video_id, min(page_no) AS gap_page, min(comment_pos) AS gap_pos
    FROM comment_items WHERE NOT whole GROUP BY ALL
),
comment_records AS (
    SELECT harvest_id, video_id, comment_pos, comment_id, comment_text, comment_author, comment_published_date
    FROM comment_items LEFT JOIN first_gaps USING (harvest_id, video_id)
    WHERE gap_pos IS NULL OR comment_pos < gap_pos
),
listing_outcomes AS (
    SELECT harvest_id, video_id, coalesce(gap_page, stop_page) AS page_no,
           CASE WHEN gap_page IS NOT NULL THEN 'comment_incomplete' WHEN NOT ended THEN 'page_unanswered' END AS reason,
           coalesce(kept, 0) AS comments_kept
    FROM (SELECT *, request_key AS video_id FROM comment_stops)
    LEFT JOIN first_gaps USING (harvest_id, video_id)
    LEFT JOIN (SELECT harvest_id, video_id, count(*) AS kept FROM comment_records GROUP BY ALL)
        USING (harvest_id, video_id)
)"""

HARVEST_CTES = f"""{LISTING_CTES},
harvests AS (
    SELECT harvest_id, min(request_key) FILTER (kind = 'channel') AS channel_id FROM ({ALL_RESPONSES}) GROUP BY ALL
),
harvest_channels AS (SELECT * FROM harvests JOIN channel_records USING (harvest_id, channel_id)),
harvest_items AS (SELECT * FROM harvest_channels JOIN playlist_records USING (harvest_id, playlist_id)),
faults (harvest_id, turn, request_key, reason) AS (
    SELECT harvest_id, 1, channel_id, 'channel_unanswered' FROM harvests h
    ANTI JOIN channel_answers a ON a.harvest_id = h.harvest_id AND a.request_key = channel_id AND page_no = 0
    UNION ALL
    SELECT harvest_id, 2, channel_id, 'channel_incomplete' FROM harvests ANTI JOIN harvest_channels USING (harvest_id)
    UNION ALL
    SELECT harvest_id, 3, playlist_id, 'playlist_unanswered' FROM harvest_channels h
    ANTI JOIN playlist_answers a ON a.harvest_id = h.harvest_id AND a.request_key = playlist_id AND page_no = 0
    UNION ALL
    SELECT harvest_id, 4, playlist_id, 'playlist_incomplete' FROM harvest_items WHERE video_id IS NULL
    UNION ALL
    SELECT harvest_id, 5 + item_pos, video_id,
           CASE WHEN available IS NULL THEN 'video_unanswered'
                WHEN NOT whole THEN 'video_incomplete' ELSE 'bad_duration' END
    FROM harvest_items LEFT JOIN video_items USING (harvest_id, video_id)
    WHERE available IS NULL OR (available AND NOT (whole AND starts_with(length, 'PT')))
),
rejects AS (
    SELECT harvest_id, request_key, reason FROM faults
    QUALIFY row_number() OVER (PARTITION BY harvest_id ORDER BY turn) = 1
),
built_channels AS (SELECT * FROM harvest_channels ANTI JOIN rejects USING (harvest_id)),
built_videos AS (
    SELECT v.*, playlist_id, (row_number() OVER (PARTITION BY harvest_id ORDER BY item_pos) - 1)::INT AS video_pos
    FROM harvest_items JOIN video_records v USING (harvest_id, video_id) ANTI JOIN rejects USING (harvest_id)
),
built_comments AS (SELECT c.*, video_pos FROM built_videos JOIN comment_records c USING (harvest_id, video_id))"""

CHANNEL_RECORDS = (
    f"WITH {RECORD_CTES} SELECT * EXCLUDE (fetched_at) FROM channel_records"
)

PLAYLIST_VIDEOS = f"WITH {RECORD_CTES} SELECT * FROM playlist_records"

FULL_PLAYLISTS = f"""
WITH {RECORD_CTES}, {_build_reachable_pages_ctes("playlist")}
SELECT harvest_id, playlist_id, video_id, min(pos)::INT AS first_pos, count(*) AS times_listed, ended AS complete
FROM (
    SELECT *, row_number() OVER (PARTITION BY harvest_id, playlist_id ORDER BY page_no, item_pos) - 1 AS pos
    FROM playlist_items
    JOIN (SELECT *, request_key AS playlist_id FROM playlist_pages) USING (harvest_id, playlist_id, page_no)
)
WHERE video_id IS NOT NULL
GROUP BY ALL
"""

VIDEO_RECORDS = f"WITH {RECORD_CTES} SELECT * FROM video_records"

LISTED_COMMENTS = f"WITH {LISTING_CTES} SELECT * FROM comment_records"

PAGING_FAILURES = (
    f"WITH {LISTING_CTES} SELECT * FROM listing_outcomes WHERE reason IS NOT NULL"
)

REJECTED_HARVESTS = f"WITH {HARVEST_CTES} SELECT * FROM rejects"

REFETCH_LIST = f"""
WITH {LISTING_CTES},
needed_playlists AS (
    SELECT harvest_id, items[1] ->> '$.contentDetails.relatedPlaylists.uploads' AS playlist_id
    FROM channel_answers WHERE page_no = 0
),
needed_videos AS (
    SELECT harvest_id, video_id AS request_key
    FROM needed_playlists JOIN playlist_records USING (harvest_id, playlist_id)
),
needed (harvest_id, kind, request_key, page_no) AS (
    SELECT harvest_id, 'channel', request_key, 0 FROM channel_responses
    UNION SELECT harvest_id, 'playlist', playlist_id, 0 FROM needed_playlists
    UNION SELECT harvest_id, 'video', request_key, 0 FROM needed_videos
    UNION SELECT harvest_id, 'comment', request_key, coalesce(stop_page, 0)
    FROM needed_videos JOIN video_answers USING (harvest_id, request_key)
    LEFT JOIN comment_stops USING (harvest_id, request_key)
    WHERE page_no = 0 AND len(items) > 0
),
answered AS ({" UNION ALL ".join(f"SELECT '{kind}' AS kind, * FROM {kind}_answers" for kind in RESPONSE_KINDS)})
SELECT harvest_id, kind, request_key, page_no,
       count(DISTINCT fetched_at) AS attempts, last(error ORDER BY fetched_at) AS last_error
FROM needed
ANTI JOIN answered USING (harvest_id, kind, request_key, page_no)
LEFT JOIN ({ALL_RESPONSES}) USING (harvest_id, kind, request_key, page_no)
WHERE request_key IS NOT NULL
GROUP BY ALL
"""
