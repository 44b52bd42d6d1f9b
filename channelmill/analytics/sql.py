"""DuckDB reference queries for the exact analyses. Tests compare the Spark results against these."""

from channelmill.functions.sql import plain_text, parse_publish_time, words
from channelmill.reports.sql import PAIRS
from channelmill.warehouse.sql import VIDEOS_WITH_COMMENT_COUNTS

TIMESTAMPED_CTES = f"""
dated_videos AS (SELECT *, {parse_publish_time("published_at")} AS published FROM stored_videos WHERE published IS NOT NULL),
uploads AS (SELECT * FROM stored_channels JOIN dated_videos USING (playlist_id)),
comments AS (
    SELECT *, nullif(comment_author, '') AS author, {parse_publish_time("comment_published_date")} AS written
    FROM stored_comments
),
channel_comments AS (SELECT channel_id, m.* FROM {PAIRS} JOIN comments m USING (video_id))"""

CHANNEL_DETAILS = f"""
WITH {TIMESTAMPED_CTES},
own AS (
    SELECT channel_id, channel_name, subscribers, count(video_id) AS video_count,
           coalesce(sum(view_count), 0)::BIGINT AS video_views, coalesce(sum(like_count), 0)::BIGINT AS video_likes,
           first(video_id ORDER BY view_count DESC NULLS LAST, video_id) AS top_video_id
    FROM stored_channels LEFT JOIN stored_videos USING (playlist_id) GROUP BY ALL
)
SELECT own.* EXCLUDE (top_video_id), count(comment_id) AS comment_count, count(DISTINCT author) AS author_count,
       video_likes / nullif(video_views, 0) AS like_rate, top_video_id
FROM own LEFT JOIN channel_comments USING (channel_id) GROUP BY ALL
"""

TOP_VIDEOS_PER_CHANNEL = f"""
SELECT channel_id, (row_number() OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id))::INT AS place,
       video_id, video_name, view_count,
       view_count / nullif(sum(view_count) OVER (PARTITION BY channel_id), 0) AS view_share
FROM {PAIRS} WHERE view_count IS NOT NULL QUALIFY place <= 10
"""

CHANNELS_ACTIVE_IN_YEAR = f"""
WITH {TIMESTAMPED_CTES}
SELECT channel_id, channel_name, count(*) AS video_count,
       min(published) AS first_published, max(published) AS last_published
FROM uploads WHERE year(published) = 2022 GROUP BY ALL
"""

PUBLISHING_ROLLUP = f"""
WITH {TIMESTAMPED_CTES}
SELECT CASE grouping(channel_id, publish_year, publish_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'channel' ELSE 'total' END AS grain,
       channel_id, publish_year, publish_month, count(*) AS video_count,
       coalesce(sum(view_count), 0)::BIGINT AS view_count, coalesce(sum(like_count), 0)::BIGINT AS like_count,
       coalesce(sum(duration_seconds), 0)::BIGINT AS duration_seconds
FROM (SELECT *, year(published)::INT AS publish_year, month(published)::INT AS publish_month FROM uploads)
GROUP BY ROLLUP (channel_id, publish_year, publish_month) HAVING count(*) > 0
"""

UPLOAD_CADENCE = f"""
WITH {TIMESTAMPED_CTES},
steps AS (
    SELECT channel_id, date_trunc('month', published)::DATE AS active,
           (epoch_us(published) - epoch_us(lag(published) OVER (PARTITION BY channel_id ORDER BY published))) / 3600e6
               AS gap,
           year(active) * 12 + month(active) - dense_rank() OVER (PARTITION BY channel_id ORDER BY active) AS run
    FROM uploads
),
streaks AS (
    SELECT channel_id, count(DISTINCT active)::INT AS longest_streak_months, min(active) AS streak_start
    FROM steps GROUP BY channel_id, run
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY longest_streak_months DESC, streak_start) = 1
)
SELECT channel_id, count(*) AS video_count, median(gap) AS median_gap_hours, max(gap) AS max_gap_hours,
       longest_streak_months, streak_start
FROM steps JOIN streaks USING (channel_id) GROUP BY ALL HAVING count(*) >= 2
"""

ENGAGEMENT_BY_LENGTH = f"""
WITH {VIDEOS_WITH_COMMENT_COUNTS}
SELECT CASE WHEN duration_seconds < 240 THEN 'short' WHEN duration_seconds <= 1200 THEN 'medium'
            WHEN duration_seconds > 1200 THEN 'long' ELSE 'unknown' END AS band,
       caption_status, count(*) AS video_count, median(view_count::DOUBLE) AS median_views,
       sum(like_count) FILTER (view_count IS NOT NULL) / nullif(sum(view_count) FILTER (like_count IS NOT NULL), 0)
           AS like_rate,
       avg(held) AS mean_comments
FROM counted_videos GROUP BY ALL
"""

COMMENT_LATENCY = f"""
WITH {TIMESTAMPED_CTES}
SELECT video_id, count(*) FILTER (delay < 0) AS early_comments, count(*) FILTER (delay >= 0) AS timed_comments,
       count(*) FILTER (delay >= 0 AND delay < 86400) AS first_day_comments,
       min(delay) FILTER (delay >= 0) AS first_delay_seconds, median(delay) FILTER (delay >= 0) AS median_delay_seconds
FROM (
    SELECT video_id, (epoch_us(written) - epoch_us(published)) / 1e6 AS delay
    FROM dated_videos LEFT JOIN comments USING (video_id)
)
GROUP BY ALL
"""

SEARCH_RESULTS = f"""
WITH worded AS (
    SELECT *, {words("video_name")} AS title, {words("video_description")} AS description,
           unnest(['bread recipe', 'guitar chord', 'easy garden', 'laptop battery sensor']) AS search_text
    FROM stored_videos
),
matches AS (
    SELECT *, len(list_intersect(title, string_split(search_text, ' ')))::INT AS title_hits
    FROM worded WHERE list_has_all(title || description, string_split(search_text, ' '))
)
SELECT search_text,
       (row_number() OVER (
           PARTITION BY search_text ORDER BY title_hits DESC, view_count DESC NULLS LAST, video_id
       ))::INT AS place,
       video_id, video_name, title_hits, view_count
FROM matches QUALIFY place <= 10
"""

HASHTAG_TRENDS = rf"""
WITH {TIMESTAMPED_CTES},
tagged AS (
    SELECT *, unnest(list_distinct(
        regexp_extract_all(lower(video_description), '(?:^|[ \t\r\n])#([\p{{L}}\p{{M}}\p{{Nd}}_]+)', 1)
    )) AS hashtag
    FROM dated_videos
),
monthly AS (
    SELECT hashtag, date_trunc('month', published)::DATE AS publish_month, count(*) AS video_count,
           coalesce(sum(view_count), 0)::BIGINT AS view_count
    FROM tagged GROUP BY ALL
)
SELECT m.*, m.video_count - coalesce(p.video_count, 0) AS video_change
FROM monthly m LEFT JOIN monthly p ON p.hashtag = m.hashtag AND p.publish_month + INTERVAL 1 MONTH = m.publish_month
"""

CHANNEL_KEYWORDS = f"""
WITH used AS (
    SELECT channel_id, word, count(*) AS uses
    FROM (SELECT channel_id, unnest({words("video_name")}) AS word FROM {PAIRS}) GROUP BY ALL
),
scored AS (
    SELECT *, uses * ln((SELECT count(DISTINCT channel_id) FROM used) / count(*) OVER (PARTITION BY word)) AS score
    FROM used
)
SELECT channel_id, (row_number() OVER (PARTITION BY channel_id ORDER BY round(score, 9) DESC, word))::INT AS place,
       word, uses, score
FROM scored QUALIFY place <= 5
"""

COMMENT_BURSTS = f"""
WITH {TIMESTAMPED_CTES},
marked AS (
    SELECT *, written > lag(written) OVER (PARTITION BY video_id ORDER BY written) + INTERVAL 30 MINUTE AS opens
    FROM comments WHERE video_id IS NOT NULL AND written IS NOT NULL
)
SELECT video_id, min(written) AS burst_start, max(written) AS burst_end,
       count(*) AS comment_count, count(DISTINCT author) AS author_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY video_id ORDER BY written) AS burst FROM marked)
GROUP BY video_id, burst HAVING count(*) >= 2
"""

DAILY_COMMENT_TREND = f"""
WITH {TIMESTAMPED_CTES}
SELECT channel_id, written::DATE AS comment_day, count(*) AS comment_count,
       (sum(count(*)) OVER (calendar RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS last_7_days,
       (sum(count(*)) OVER calendar)::BIGINT AS running_total
FROM channel_comments WHERE written IS NOT NULL GROUP BY channel_id, comment_day
WINDOW calendar AS (PARTITION BY channel_id ORDER BY comment_day)
"""

PASTED_COMMENTS = f"""
WITH {TIMESTAMPED_CTES}
SELECT {plain_text("comment_text")} AS plain_text, count(*) AS comment_count,
       count(DISTINCT video_id) AS video_count, count(DISTINCT author) AS author_count, min(written) AS first_seen
FROM comments WHERE length(plain_text) >= 30 GROUP BY ALL HAVING video_count >= 3
"""

TOP_COMMENTERS = f"""
WITH {TIMESTAMPED_CTES}
SELECT channel_id,
       (row_number() OVER (
           PARTITION BY channel_id ORDER BY count(*) DESC, count(DISTINCT video_id) DESC, author
       ))::INT AS place,
       author AS comment_author, count(*) AS comment_count, count(DISTINCT video_id) AS video_count
FROM channel_comments WHERE author IS NOT NULL GROUP BY channel_id, author QUALIFY place <= 10
"""

COMMENTER_RETENTION = f"""
WITH {TIMESTAMPED_CTES},
visits AS (
    SELECT author, written, date_trunc('month', min(written) OVER (PARTITION BY author))::DATE AS cohort_month
    FROM comments WHERE author IS NOT NULL AND written IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT author) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, written)::INT AS months_later,
       count(DISTINCT author) AS active_authors, cohort_size, active_authors / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_later, cohort_size
"""

AUDIENCE_OVERLAP = f"""
WITH {TIMESTAMPED_CTES},
audiences AS (
    SELECT channel_id, author, count(*) OVER (PARTITION BY channel_id) AS size
    FROM channel_comments WHERE author IS NOT NULL GROUP BY channel_id, author
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_authors,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.author = b.author AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
HAVING count(*) >= 3 AND 20 * count(*) >= a.size + b.size - count(*)
"""
