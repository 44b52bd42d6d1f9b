"""DuckDB reference queries for the ten reports. Tests compare the Spark results against them."""

from channelmill.functions.sql import parse_publish_time

PAIRS = "stored_channels JOIN stored_videos USING (playlist_id)"

VIDEO_CHANNELS = f"SELECT video_name, channel_name FROM {PAIRS}"

CHANNELS_BY_VIDEO_COUNT = """
SELECT channel_name, total_videos FROM stored_channels ORDER BY total_videos DESC NULLS LAST, channel_id
"""

TOP_VIEWED = f"""
SELECT video_name, view_count, channel_name FROM {PAIRS}
ORDER BY view_count DESC NULLS LAST, video_id, channel_id LIMIT 10
"""

COMMENTS_PER_VIDEO = """
SELECT video_id, video_name, count(*) AS comment_count
FROM stored_videos JOIN stored_comments USING (video_id) GROUP BY video_id, video_name
"""

TOP_LIKED = f"""
SELECT video_name, like_count, channel_name FROM {PAIRS}
ORDER BY like_count DESC NULLS LAST, video_id, channel_id LIMIT 10
"""

LIKES_PER_VIDEO = "SELECT video_name, like_count FROM stored_videos"

CHANNEL_VIEWS = "SELECT views AS total_views, channel_name FROM stored_channels"

PUBLISHED_IN_YEAR = f"""
SELECT channel_name, published_at FROM {PAIRS} WHERE year({parse_publish_time("published_at")}) = 2023
"""

AVG_DURATION = f"""
SELECT channel_name, sign(seconds) * ((200 * abs(seconds) + 60 * timed) // (120 * timed)) / 100
           AS avg_duration_in_minutes
FROM (
    SELECT channel_name, sum(duration_seconds) AS seconds, nullif(count(duration_seconds), 0) AS timed
    FROM {PAIRS} GROUP BY ALL
)
"""

TOP_COMMENTED = f"""
SELECT channel_name, video_name, count(*) AS comment_count
FROM {PAIRS} SEMI JOIN stored_playlists USING (playlist_id) JOIN stored_comments USING (video_id)
GROUP BY channel_id, channel_name, video_id, video_name
ORDER BY count(*) DESC, video_id, channel_id LIMIT 10
"""
