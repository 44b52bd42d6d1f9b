"""DuckDB reference queries for the expected job outputs. Tests compare dry-run results against them."""

from channelmill.functions.sql import all_counters_valid
from channelmill.harvest.sql import HARVEST_CTES, LISTING_CTES
from channelmill.lake.sql import SNAPSHOT_CTES
from channelmill.reports import sql as reports
from channelmill.reports.menu import REPORTS
from channelmill.schemas import CHANNELS, COMMENTS, VIDEOS, WAREHOUSE_TABLES, TableSpec

_LAKE_ORDER = {
    "channels": "harvest_id",
    "videos": "(harvest_id, video_pos)",
    "comments": "(harvest_id, video_pos, comment_pos)",
}


def _deduplicate_snapshots_sql(spec: TableSpec, source: str, direction: str) -> str:
    """Build a query for the earliest (ASC) or latest (DESC) valid snapshot per key, casting counters to BIGINT."""
    select_exprs = (
        f"try_cast({name} AS BIGINT) AS {name}" if name in spec.counters else name
        for name in spec.columns
    )
    return f"""
    SELECT {", ".join(select_exprs)}, harvest_id FROM {source}_{spec.name}
    WHERE {spec.key} IS NOT NULL AND {all_counters_valid(*spec.counters) or "true"}
    QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY {_LAKE_ORDER[spec.name]} {direction}) = 1"""


def _migration_sql(source: str = "lake", stored_if: str = "true") -> str:
    """Build CTEs for the rows a migration inserts (new_*) and the resulting tables (final_*)."""
    load_ctes = ", ".join(
        f"""
old_{spec.name} AS (SELECT * FROM stored_{spec.name} WHERE {stored_if}),
new_{spec.name} AS (
    SELECT * FROM ({_deduplicate_snapshots_sql(spec, source, "ASC")}) ANTI JOIN old_{spec.name} USING ({spec.key})
),
final_{spec.name} AS (FROM old_{spec.name} UNION ALL SELECT * EXCLUDE (harvest_id) FROM new_{spec.name})"""
        for spec in (CHANNELS, VIDEOS, COMMENTS)
    )
    return f"""{load_ctes},
old_playlists AS (SELECT * FROM stored_playlists WHERE {stored_if}),
new_playlists AS (
    SELECT playlist_id, min(channel_id) AS channel_id
    FROM final_channels ANTI JOIN old_playlists USING (playlist_id) WHERE playlist_id IS NOT NULL GROUP BY ALL
),
final_playlists AS (FROM old_playlists UNION ALL FROM new_playlists)"""


def overview_sql(prefix: str, columns: str) -> str:
    """Build a query that unions the four warehouse tables with the given name prefix."""
    return f"""
SELECT table_name, row_key, {columns} FROM (
    SELECT 'channels' AS table_name, channel_id AS row_key, channel_name AS label, views AS view_count, *
    FROM {prefix}_channels
    UNION ALL BY NAME
    SELECT 'playlists' AS table_name, playlist_id AS row_key, channel_id AS parent_key FROM {prefix}_playlists
    UNION ALL BY NAME
    SELECT 'videos' AS table_name, video_id AS row_key, playlist_id AS parent_key, video_name AS label, *
    FROM {prefix}_videos
    UNION ALL BY NAME
    SELECT 'comments' AS table_name, comment_id AS row_key, video_id AS parent_key, comment_text AS label, *
    FROM {prefix}_comments
)"""


MIGRATION = f"{SNAPSHOT_CTES}, {_migration_sql()}"

BUILT_LAKE = f"""
WITH {HARVEST_CTES}
SELECT harvest_id, fetched_at AS harvested_at, channel_id, channel_name, c.playlist_id, video_pos, v.video_id,
       video_name, view_count, duration, duration_seconds, comment_pos, comment_id, comment_text
FROM built_channels c LEFT JOIN built_videos v USING (harvest_id) LEFT JOIN built_comments USING (harvest_id, video_pos)
"""

MIGRATED_ROWS = f"WITH {MIGRATION} {overview_sql('new', 'parent_key, harvest_id')}"

DIRECTLY_LOADED_ROWS = f"WITH {HARVEST_CTES}, {_migration_sql('built')} {overview_sql('new', 'parent_key, harvest_id')}"

LOADED_CHANNELS = f"WITH {MIGRATION} SELECT * FROM final_channels"

LOADED_PLAYLISTS = f"WITH {MIGRATION} SELECT * FROM final_playlists"

LOADED_VIDEOS = f"WITH {MIGRATION} SELECT * FROM final_videos"

LOADED_COMMENTS = f"WITH {MIGRATION} SELECT * FROM final_comments"

INITIAL_WAREHOUSE = f"""
WITH {SNAPSHOT_CTES}, {_migration_sql(stored_if="false")} {overview_sql("final", "parent_key, label, view_count")}
"""

RESUMED_MIGRATION_COUNTS = f"""
WITH {MIGRATION},
sizes (table_name, committed_in, old_rows, new_rows) AS (
    SELECT 'channels', 1, (SELECT count(*) FROM old_channels), (SELECT count(*) FROM new_channels)
    UNION ALL SELECT 'playlists', 2, (SELECT count(*) FROM old_playlists), (SELECT count(*) FROM new_playlists)
    UNION ALL SELECT 'videos', 2, (SELECT count(*) FROM old_videos), (SELECT count(*) FROM new_videos)
    UNION ALL SELECT 'comments', 3, (SELECT count(*) FROM old_comments), (SELECT count(*) FROM new_comments)
)
SELECT attempt, table_name, old_rows + if(attempt >= committed_in, new_rows, 0) AS row_count,
       row_count AS distinct_keys, if(attempt = committed_in, new_rows, 0) AS rows_added
FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM sizes)
"""

FINAL_VIDEOS_WITH_CHANNELS = f"""
WITH {HARVEST_CTES}, {SNAPSHOT_CTES},
both_channels AS (FROM lake_channels UNION ALL BY NAME FROM built_channels ANTI JOIN lake USING (harvest_id)),
both_videos AS (FROM lake_videos UNION ALL BY NAME FROM built_videos ANTI JOIN lake USING (harvest_id)),
both_comments AS (FROM lake_comments UNION ALL BY NAME FROM built_comments ANTI JOIN lake USING (harvest_id)),
{_migration_sql("both")}
SELECT video_id, channel_id, video_name, channel_name, published_at, view_count, like_count, duration_seconds,
       (SELECT count(*) FROM final_comments m WHERE m.video_id = v.video_id) AS comments_held
FROM final_videos v JOIN final_channels USING (playlist_id)
"""

DATABASE_ROWS = overview_sql("stored", "parent_key, label, view_count")

PUBLISHED_COLUMNS = " UNION ALL ".join(
    f"""
SELECT {report.number} AS report_no, {position} AS column_pos, '{label}' AS label,
       count(*) AS row_count, count(*) - count(#{position + 1}) AS null_count
FROM ({getattr(reports, report.function.__name__.upper())})"""
    for report in REPORTS
    for position, label in enumerate(report.labels)
)


def _report_rows_sql(report_no: int, sql: str, amount_expr: str = "NULL") -> str:
    rank_expr = "row_number() OVER ()" if "ORDER BY" in sql else "NULL"
    migrated_sql = sql.replace("stored_", "final_")
    return f"SELECT {report_no} AS report_no, ({rank_expr})::INT AS place, {amount_expr}::BIGINT AS amount, * FROM ({migrated_sql})"


_REPORT_QUERIES = (
    _report_rows_sql(1, reports.VIDEO_CHANNELS),
    _report_rows_sql(2, reports.CHANNELS_BY_VIDEO_COUNT, "total_videos"),
    _report_rows_sql(3, reports.TOP_VIEWED, "view_count"),
    _report_rows_sql(4, reports.COMMENTS_PER_VIDEO, "comment_count"),
    _report_rows_sql(5, reports.TOP_LIKED, "like_count"),
    _report_rows_sql(6, reports.LIKES_PER_VIDEO, "like_count"),
    _report_rows_sql(7, reports.CHANNEL_VIEWS, "total_views"),
    _report_rows_sql(8, reports.PUBLISHED_IN_YEAR),
    _report_rows_sql(9, reports.AVG_DURATION),
    _report_rows_sql(10, reports.TOP_COMMENTED, "comment_count"),
)

REPORTS_AFTER_MIGRATION = f"""
WITH {MIGRATION}
SELECT report_no, place, video_id, video_name, channel_name, published_at, amount, avg_duration_in_minutes
FROM ({" UNION ALL BY NAME ".join(_REPORT_QUERIES)})
"""


def _served(stage: int, prefix: str) -> str:
    return " UNION ALL ".join(
        f"""
SELECT {stage} AS stage, unnest(['bare', 'qualified', 'files']) AS route, '{spec.name}' AS table_name,
       count(*) AS row_count, count(DISTINCT {spec.key}) AS distinct_keys,
       coalesce(sum(length({text_col})), 0)::BIGINT AS text_length, {sorted(spec.columns)} AS column_names
FROM {prefix}_{spec.name}"""
        for spec, text_col in zip(
            WAREHOUSE_TABLES,
            ("channel_name", "channel_id", "video_name", "comment_text"),
        )
    )


_EARLY_MIGRATION = MIGRATION.replace(
    "FROM lake_documents", "FROM lake_documents WHERE harvested_at < '2024-06-01'"
)

SERVED_TABLES = f"""
WITH {", ".join(f"early_{spec.name} AS (WITH {_EARLY_MIGRATION} FROM final_{spec.name})" for spec in WAREHOUSE_TABLES)},
{MIGRATION.replace("FROM stored_", "FROM early_")}
{" UNION ALL ".join(map(_served, range(3), ("stored", "early", "final")))}
"""

COMPACTED_LAKE = f"""
WITH {SNAPSHOT_CTES}
SELECT harvest_id, date_trunc('month', c.harvested_at)::DATE AS harvest_month, c.channel_id,
       count(video_pos) AS video_count, coalesce(sum(comments_held), 0)::BIGINT AS comment_count
FROM lake_channels c LEFT JOIN lake_videos USING (harvest_id)
GROUP BY ALL
"""


def _refresh_table_sql(spec: TableSpec) -> str:
    return f"""
WITH {SNAPSHOT_CTES}, newest AS (SELECT * EXCLUDE (harvest_id) FROM ({_deduplicate_snapshots_sql(spec, "lake", "DESC")})),
changed AS (FROM newest EXCEPT FROM stored_{spec.name})
SELECT *, if({spec.key} IN (SELECT {spec.key} FROM stored_{spec.name}), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored_{spec.name} ANTI JOIN changed USING ({spec.key})
"""


REFRESHED_CHANNELS = _refresh_table_sql(CHANNELS)

REFRESHED_VIDEOS = _refresh_table_sql(VIDEOS)

COMMENT_CHANGES = f"""
WITH {LISTING_CTES},
newest AS (SELECT video_id, max(harvest_id) AS harvest_id FROM listing_outcomes WHERE reason IS NULL GROUP BY ALL),
listed AS (
    SELECT comment_id, video_id, comment_text, comment_author, comment_published_date
    FROM comment_records JOIN newest USING (harvest_id, video_id)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY harvest_id DESC, video_id, comment_pos) = 1
)
SELECT comment_id, if(comment_id IN (SELECT comment_id FROM stored_comments), 'updated', 'inserted') AS action,
       * EXCLUDE (comment_id)
FROM (FROM listed EXCEPT FROM stored_comments)
UNION ALL
SELECT comment_id, 'deleted', * EXCLUDE (comment_id)
FROM stored_comments SEMI JOIN newest USING (video_id) ANTI JOIN listed USING (comment_id)
"""

PURGE_ROW_COUNTS = f"""
WITH {LISTING_CTES},
unavailable AS (
    SELECT video_id FROM video_items GROUP BY video_id HAVING NOT arg_max(available, harvest_id)
)
SELECT u.video_id, video_name, (v.video_id IS NOT NULL)::BIGINT AS videos_deleted,
       (SELECT count(*) FROM stored_comments m WHERE m.video_id = u.video_id) AS comments_deleted
FROM unavailable u LEFT JOIN stored_videos v ON u.video_id = v.video_id
WHERE v.video_id IS NOT NULL OR u.video_id IN (SELECT video_id FROM stored_comments)
"""
