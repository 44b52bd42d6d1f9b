"""DuckDB SQL reference implementations of the lake queries, used by the tests to verify the Spark jobs."""

from channelmill.functions.sql import counter, parse_publish_time

SNAPSHOT_CTES = """
lake AS (SELECT * FROM lake_documents QUALIFY row_number() OVER (PARTITION BY harvest_id) = 1),
listed_videos AS (
    SELECT harvest_id, harvested_at, channel, unnest(videos) AS v, unnest(range(len(videos)))::INT AS video_pos
    FROM lake
),
listed_comments AS (
    SELECT harvest_id, video_pos, unnest(v.comments) AS c, unnest(range(len(v.comments)))::INT AS comment_pos
    FROM listed_videos
),
lake_channels AS (
    SELECT harvest_id, harvested_at, channel.Channel_Id AS channel_id, channel.Channel_Name AS channel_name,
           channel.Subscribers_Count AS subscribers, channel.Views AS views,
           channel.Channel_Description AS description, channel.Total_Videos AS total_videos,
           channel.channel_Playlist_Id AS playlist_id
    FROM lake
),
lake_videos AS (
    SELECT harvest_id, harvested_at, video_pos, channel.Channel_Id AS channel_id, v.Video_Id AS video_id,
           channel.channel_Playlist_Id AS playlist_id, v.Video_Name AS video_name,
           v.Video_Description AS video_description, v.Video_Statistics AS video_statistics,
           v.Comment_Count AS comment_count, v.View_Count AS view_count, v.Like_Count AS like_count,
           v.Favorite_Count AS favorite_count, v.Published_At AS published_at, v.Duration AS duration,
           v.Total_Time AS duration_seconds, v.Thumbnail AS thumbnail, v.Caption_Status AS caption_status,
           coalesce(len(v.comments), 0) AS comments_held
    FROM listed_videos
),
lake_comments AS (
    SELECT harvest_id, video_pos, comment_pos, c.Comment_Id AS comment_id, c.Video_ID AS video_id,
           c.Comment_Text AS comment_text, c.Comment_Author AS comment_author,
           c.Comment_PublishedAt AS comment_published_date
    FROM listed_comments
)"""

INVALID_VALUES = f"""
WITH {SNAPSHOT_CTES},
parts AS (
    SELECT harvest_id, NULL::INT AS video_pos, NULL::INT AS comment_pos, to_json(channel) AS part FROM lake
    UNION ALL SELECT harvest_id, video_pos, NULL, coalesce(to_json(v), '{{"Video_Id": null}}') FROM listed_videos
    UNION ALL SELECT harvest_id, video_pos, comment_pos, coalesce(to_json(c), '{{"Comment_Id": null}}')
    FROM listed_comments
),
fields AS (SELECT *, part ->> field AS value FROM (SELECT *, unnest(json_keys(part)) AS field FROM parts))
SELECT harvest_id, video_pos, comment_pos, field,
       CASE
           WHEN value IS NULL THEN if(field IN ('Channel_Id', 'Video_Id', 'Comment_Id'), 'missing_id', NULL)
           WHEN field IN ('Views', 'Total_Videos') OR ends_with(field, '_Count') THEN
               CASE WHEN {counter("value")} IS NULL THEN 'not_a_number'
                    WHEN {counter("value")} > 2147483647 THEN 'over_int' END
           WHEN field = 'Total_Time' THEN if(try_cast(value AS BIGINT) > 2147483647, 'over_int', NULL)
           WHEN field IN ('Channel_Description', 'Video_Description', 'Comment_Text')
               THEN if(strlen(value) > 65535, 'too_long', NULL)
           WHEN length(value) > 255 THEN 'too_long'
       END AS problem
FROM fields
WHERE field != 'comments' AND problem IS NOT NULL
"""

VIDEO_HISTORY = f"""
WITH {SNAPSHOT_CTES}
SELECT harvest_id, video_pos, harvested_at, channel_id, playlist_id, video_id, video_name,
       {counter("view_count")} AS view_count, {counter("like_count")} AS like_count,
       {counter("comment_count")} AS comment_count, comments_held
FROM lake_videos
"""

CHANNEL_VERSIONS = f"""
WITH {SNAPSHOT_CTES},
marked AS (
    SELECT *, [channel_name, description, playlist_id] AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY channel_id ORDER BY harvest_id) AS starts
    FROM lake_channels WHERE channel_id IS NOT NULL
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY channel_id ORDER BY harvest_id))::INT AS version_no FROM marked
),
versions AS (
    SELECT channel_id, version_no, channel_name, description, playlist_id,
           arg_min(harvested_at, harvest_id) AS valid_from, count(*) AS harvests
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (harvests), lead(valid_from) OVER (PARTITION BY channel_id ORDER BY version_no) AS valid_to, harvests
FROM versions
"""

CHANNEL_GROWTH = f"""
WITH {SNAPSHOT_CTES},
steps AS (
    SELECT harvest_id, channel_id, lag(harvest_id) OVER visits AS previous_harvest_id,
           (epoch_us(harvested_at) - epoch_us(lag(harvested_at) OVER visits)) / 86400e6 AS days_between,
           {counter("subscribers")} - lag({counter("subscribers")}) OVER visits AS subscribers_gained,
           {counter("views")} - lag({counter("views")}) OVER visits AS views_gained,
           {counter("total_videos")} - lag({counter("total_videos")}) OVER visits AS videos_gained
    FROM lake_channels WHERE channel_id IS NOT NULL
    WINDOW visits AS (PARTITION BY channel_id ORDER BY harvest_id)
)
SELECT *, CASE WHEN days_between > 0 THEN views_gained / days_between END AS views_per_day
FROM steps WHERE previous_harvest_id IS NOT NULL
"""

TRENDING_VIDEOS = f"""
WITH {SNAPSHOT_CTES},
sightings AS (
    SELECT video_id, harvest_id, harvested_at, video_name, {counter("view_count")} AS seen
    FROM lake_videos WHERE video_id IS NOT NULL AND seen IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, harvest_id ORDER BY video_pos) = 1
),
newest AS (
    SELECT video_id, video_name, seen - lead(seen) OVER back AS views_gained,
           (epoch_us(harvested_at) - epoch_us(lead(harvested_at) OVER back)) / 86400e6 AS days
    FROM sightings
    WINDOW back AS (PARTITION BY video_id ORDER BY harvest_id DESC)
    QUALIFY row_number() OVER back = 1
)
SELECT (row_number() OVER (ORDER BY views_gained / days DESC, video_id))::INT AS place,
       video_id, video_name, views_gained, views_gained / days AS views_per_day
FROM newest WHERE days > 0
QUALIFY place <= 10
"""

VIDEO_CHANGES = f"""
WITH {SNAPSHOT_CTES},
steps AS (
    SELECT harvest_id, channel_id, lag(harvest_id) OVER (PARTITION BY channel_id ORDER BY harvest_id) AS previous
    FROM lake_channels WHERE channel_id IS NOT NULL QUALIFY previous IS NOT NULL
),
titles AS (
    SELECT harvest_id AS listed_in, video_id, video_name FROM lake_videos WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY harvest_id, video_id ORDER BY video_pos) = 1
)
SELECT harvest_id, video_id, channel_id,
       CASE WHEN older.listed_in IS NULL THEN 'added' WHEN newer.listed_in IS NULL THEN 'dropped'
            WHEN older.video_name IS DISTINCT FROM newer.video_name THEN 'retitled' END AS change_kind,
       older.video_name AS old_name, newer.video_name AS new_name
FROM (SELECT * FROM steps JOIN titles ON listed_in = previous) older
FULL JOIN (SELECT * FROM steps JOIN titles ON listed_in = harvest_id) newer USING (harvest_id, video_id, channel_id)
WHERE change_kind IS NOT NULL
"""

COMMENT_EDITS = f"""
WITH {SNAPSHOT_CTES},
edits AS (
    SELECT *, lag(comment_text) OVER (
        PARTITION BY comment_id ORDER BY harvest_id NULLS FIRST, video_pos, comment_pos
    ) AS old_text
    FROM (SELECT * FROM lake_comments UNION ALL BY NAME SELECT * FROM stored_comments)
    WHERE comment_id IS NOT NULL AND comment_text IS NOT NULL
    QUALIFY old_text != comment_text
)
SELECT comment_id,
       (row_number() OVER (PARTITION BY comment_id ORDER BY harvest_id, video_pos, comment_pos))::INT AS edit_no,
       harvest_id, old_text, comment_text AS new_text
FROM edits
"""

SUBSCRIBERS_AT_UPLOAD = f"""
WITH {SNAPSHOT_CTES},
uploads AS (
    SELECT video_id, channel_id, {parse_publish_time("published_at")} AS published_at
    FROM lake_videos WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY harvest_id, video_pos) = 1
)
SELECT u.*, c.harvest_id AS as_of_harvest_id, {counter("c.subscribers")} AS subscribers
FROM uploads u LEFT JOIN lake_channels c
    ON c.channel_id = u.channel_id AND c.harvested_at <= u.published_at AND {counter("c.subscribers")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY c.harvested_at DESC, c.harvest_id DESC) = 1
"""
