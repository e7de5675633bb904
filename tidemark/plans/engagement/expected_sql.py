"""Reference DuckDB SQL for the expected results of the course queries."""

_WINDOWED_PLAYS = """
    SELECT *,
           to_timestamp((floor(epoch_us(ts) / 1e7) - back) * 10) AS window_start,
           window_start + INTERVAL 60 SECOND AS window_end
    FROM (SELECT *, unnest(range(6)) AS back FROM plays)
"""

HOURS_PER_PROF = """
    SELECT prof_name, sum(course_hours)::BIGINT AS total_hours
    FROM profs JOIN courses USING (course_name)
    GROUP BY ALL
"""

SLIDING_WATCH_TIME = f"""
    SELECT window_start, window_end, course_name, sum(video_duration)::BIGINT AS total_duration
    FROM ({_WINDOWED_PLAYS}) JOIN videos USING (video_id)
    GROUP BY ALL
"""

TOP_COURSE_PER_WINDOW = f"""
    SELECT * FROM ({SLIDING_WATCH_TIME})
    WHERE course_name IS NOT NULL
    QUALIFY total_duration = max(total_duration) OVER (PARTITION BY window_start)
"""

ENRICHED_PLAYS = """
    SELECT seq, ts, video_id, video_duration, course_name, course_hours, course_students
    FROM plays JOIN videos USING (video_id) JOIN courses USING (course_name)
"""

VIEW_PERCENTAGE_BY_COURSE = f"""
    SELECT video_id, course_name, course_students, count(*) AS views,
           format('{{:,.3f}}', count(*) / nullif(course_students, 0) * 100) AS view_pct
    FROM ({ENRICHED_PLAYS})
    GROUP BY video_id, course_name, course_students
"""

VIEW_PERCENTAGE = f"SELECT video_id, view_pct FROM ({VIEW_PERCENTAGE_BY_COURSE})"

VIEW_COUNTS = """
    SELECT video_id, count(*) AS views, min(ts) AS first_ts, max(ts) AS last_ts
    FROM plays WHERE video_id IS NOT NULL
    GROUP BY ALL
"""

PROF_WATCH_TIME = f"""
    WITH viewing AS (
        SELECT prof_name, count(*) AS views, sum(video_duration)::BIGINT AS total_duration
        FROM profs JOIN videos USING (course_name) JOIN plays USING (video_id)
        GROUP BY ALL
    )
    SELECT p.prof_name, total_hours, coalesce(views, 0) AS views, total_duration
    FROM (SELECT DISTINCT prof_name FROM profs) p
    LEFT JOIN ({HOURS_PER_PROF}) h ON p.prof_name IS NOT DISTINCT FROM h.prof_name
    LEFT JOIN viewing v ON p.prof_name IS NOT DISTINCT FROM v.prof_name
"""

COURSE_ENGAGEMENT_SUMMARY = """
    SELECT c.course_name, students,
           count(DISTINCT v.video_id) AS listed_videos,
           count(DISTINCT p.video_id) AS watched_videos,
           count(p.seq) AS views,
           count(p.seq) / nullif(students, 0) AS views_per_student
    FROM (SELECT course_name, max(course_students) AS students FROM courses GROUP BY ALL) c
    LEFT JOIN (SELECT DISTINCT course_name, video_id FROM videos) v USING (course_name)
    LEFT JOIN plays p ON p.video_id = v.video_id
    WHERE c.course_name IS NOT NULL
    GROUP BY c.course_name, students
"""

TOP_VIDEOS_PER_COURSE = """
    SELECT course_name, video_id, count(*) AS views
    FROM (SELECT DISTINCT course_name, video_id FROM videos) JOIN plays USING (video_id)
    WHERE course_name IS NOT NULL
    GROUP BY course_name, video_id
    QUALIFY views = max(views) OVER (PARTITION BY course_name)
"""

CATALOG_JOIN_AUDIT = """
    SELECT 'repeated_course' AS issue, course_name AS subject, count(*) AS row_count
    FROM courses WHERE course_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'repeated_video', video_id::VARCHAR, count(*)
    FROM videos WHERE video_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'prof_without_course', course_name, count(*)
    FROM profs ANTI JOIN courses USING (course_name) GROUP BY ALL
    UNION ALL
    SELECT 'video_without_course', course_name, count(*)
    FROM videos ANTI JOIN courses USING (course_name) GROUP BY ALL
    UNION ALL
    SELECT 'play_without_video', video_id::VARCHAR, count(*)
    FROM plays ANTI JOIN videos USING (video_id) GROUP BY ALL
"""

LATE_PLAY_PROFILE = """
    SELECT to_timestamp(floor(epoch_us(ts) / 36e8) * 3600) AS hour_start,
           count(*) AS play_count,
           count(*) FILTER (lateness > 60e6) AS over_minute,
           count(*) FILTER (lateness > 3600e6) AS over_hour,
           max(lateness) AS max_lateness_us
    FROM (SELECT ts, max(epoch_us(ts)) OVER (ORDER BY seq) - epoch_us(ts) AS lateness FROM plays)
    GROUP BY ALL
"""

WRAPPED_IDS = """
    SELECT seq, ts, seq % 3000 AS wrapped_id, 'Key' || seq % 3000 AS record_key FROM plays
"""

# Counts excluding and including late rows: the lower and upper bounds for a job with a watermark.
WATCH_TIME_BOUNDS = """
    SELECT to_timestamp((floor(epoch(ts) / 10) - back) * 10) AS window_start, course_name,
           count(*) FILTER (NOT late) AS on_time, count(*) AS matches,
           sum(video_duration) AS total_duration
    FROM (SELECT *, ts < max(ts) OVER (ORDER BY seq) - INTERVAL 10 MINUTE AS late FROM plays)
    JOIN videos USING (video_id), range(6) steps(back) GROUP BY ALL
"""
