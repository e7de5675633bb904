"""Reference DuckDB SQL that defines the expected results of the weather bot's queries."""

_ROUTED = """
    SELECT DISTINCT * REPLACE (coalesce(route, 'fallback') AS route)
    FROM chat_requests LEFT JOIN chat_rules ON content = phrase
"""

_DEDUPLICATED_SNAPSHOTS = """
    SELECT * FROM forecasts
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY city, issued_at)
"""

_SLOT = "slots[greatest(8 * horizon + 1, 0)]"

_WIND_TEXT = rf"regexp_replace({_SLOT}.wind.speed::VARCHAR, '\.0$', '')"

_ANSWERS = f"""
    SELECT r.*, snapshot_id, issued_at,
           CASE route WHEN 'forecast' THEN {_SLOT}.weather[1].description ELSE {_WIND_TEXT} END
               AS answer
    FROM (SELECT * FROM ({_ROUTED}) WHERE route IN ('forecast', 'wind')) r
    ASOF LEFT JOIN ({_DEDUPLICATED_SNAPSHOTS}) f ON r.city = f.city AND r.ts >= f.issued_at
"""

_MINUTE_NO = "floor(epoch_us(ts) / 6e7)::BIGINT"

_MINUTES = f"""
    SELECT unnest(generate_series(min({_MINUTE_NO}), max({_MINUTE_NO}))) AS minute_no
    FROM chat_requests
"""

ROUTES = f"SELECT seq, content, route, city, horizon FROM ({_ROUTED})"

PREFIX_CLASSES = """
    SELECT DISTINCT seq,
           CASE WHEN regexp_matches(content, '^Sky (tomorrow|in two days)') THEN 'forecast'
                WHEN regexp_matches(content, '^Wind (tomorrow|in two days)') THEN 'wind'
           END AS metric,
           CASE WHEN regexp_matches(content, '^(Sky|Wind) tomorrow') THEN 1
                WHEN regexp_matches(content, '^(Sky|Wind) in two days') THEN 2
           END AS horizon
    FROM chat_requests
"""

FORECAST_FIELDS = f"""
    SELECT snapshot_id, horizon, city, {_SLOT}.weather[1].description AS description,
           {_SLOT}.wind.speed AS wind_speed, {_WIND_TEXT} AS wind_text
    FROM (SELECT *, unnest([1, 2]) AS horizon FROM forecasts)
"""

CURRENT_SNAPSHOTS = f"""
    SELECT seq, city, snapshot_id, issued_at,
           (epoch_us(ts) - epoch_us(issued_at)) // 1000000 AS age_seconds
    FROM ({_ANSWERS})
"""

ANSWER_CHANGES = f"""
    SELECT seq, city, route, horizon, answer,
           lag(answer) OVER (PARTITION BY city, route, horizon ORDER BY seq) AS previous_answer,
           CASE previous_answer = answer WHEN true THEN 'same' WHEN false THEN 'changed'
                                         ELSE 'first' END AS status
    FROM ({_ANSWERS}) WHERE answer IS NOT NULL
"""

ANSWER_CHANGE_RATE = f"""
    SELECT city, route, horizon, count(*) AS requests, count(*) - count(answer) AS unavailable,
           count(*) FILTER (status = 'changed') AS changes,
           CASE WHEN count(answer) > 1 THEN changes / (count(answer) - 1) END AS change_rate
    FROM ({_ANSWERS}) LEFT JOIN (SELECT seq, status FROM ({ANSWER_CHANGES})) USING (seq)
    GROUP BY city, route, horizon
"""

REPLIES = f"""
    SELECT seq, chat_id, route, answer,
           CASE WHEN route IN ('forecast', 'wind') THEN coalesce(change, 'unavailable')
                ELSE route END AS status,
           CASE WHEN answer IS NOT NULL THEN
                    replace(replace(reply_template, '{{city}}', city), '{{value}}', answer)
                    || CASE change WHEN 'same' THEN ' As before.' WHEN 'changed' THEN ' Revised.'
                                   ELSE ' ' END
                WHEN route IN ('forecast', 'wind') THEN 'No data.'
                ELSE coalesce(reply_template, 'Try /help.') END AS reply
    FROM ({_ROUTED})
    LEFT JOIN (SELECT seq, answer, status AS change FROM ({ANSWER_CHANGES})) USING (seq)
"""

REQUESTS_PER_MINUTE = f"""
    SELECT to_timestamp(minute_no * 60) AS minute_start,
           count(*) FILTER (route = 'forecast') AS forecast,
           count(*) FILTER (route = 'wind') AS wind,
           count(*) FILTER (route = 'help') AS help,
           count(seq) - count(phrase) AS fallback
    FROM ({_MINUTES}) LEFT JOIN ({_ROUTED}) ON minute_no = {_MINUTE_NO}
    GROUP BY minute_no
"""

ANSWERED_PER_MINUTE = f"""
    SELECT to_timestamp(minute_no * 60) AS minute_start,
           count(answer) FILTER (route = 'forecast') AS forecast,
           count(answer) FILTER (route = 'wind') AS wind,
           printf('{{"forecast":%d,"wind":%d}}', forecast, wind) AS counters_json
    FROM ({_MINUTES}) LEFT JOIN ({_ANSWERS}) ON minute_no = {_MINUTE_NO}
    GROUP BY minute_no
"""

COUNTER_TICKS = f"""
    WITH arrivals AS (
        SELECT DISTINCT seq, max({_MINUTE_NO}) OVER (ORDER BY seq) AS arrival FROM chat_requests
    ), ticks AS (
        SELECT unnest(generate_series(min(arrival), max(arrival) + 5)) AS tick FROM arrivals
    )
    SELECT to_timestamp(tick * 60) AS tick_at,
           count(answer) FILTER (route = 'forecast') AS forecast,
           count(answer) FILTER (route = 'wind') AS wind,
           printf('{{"forecast":%d,"wind":%d}}', forecast, wind) AS counters_json
    FROM ticks LEFT JOIN (arrivals JOIN ({_ANSWERS}) USING (seq)) ON tick = arrival + 1
    GROUP BY tick
"""

DELIVERY_STATUSES = """
    SELECT *, CASE WHEN first_delivery_no < delivery_no THEN 'copy'
                   WHEN seq < highest_seq THEN 'straggler' ELSE 'new' END AS verdict
    FROM (
        SELECT delivery_no, seq, min(delivery_no) OVER (PARTITION BY seq) AS first_delivery_no,
               max(seq) OVER earlier AS highest_seq
        FROM chat_inbox
        WINDOW earlier AS (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
"""

_NORMALIZE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ ?' || chr(9) || chr(10) || chr(13), 'abcdefghijklmnopqrstuvwxyz'"

NEAR_MISSES = f"""
    SELECT known.phrase, count(*) AS requests, count(DISTINCT chat_id) AS chats,
           count(DISTINCT content) AS spellings
    FROM ({_ROUTED}) r
    JOIN chat_rules known ON translate(content, {_NORMALIZE_ARGS}) = translate(known.phrase, {_NORMALIZE_ARGS})
    WHERE r.phrase IS NULL
    GROUP BY ALL
"""

WIND_REVISION_LINES = f"""
    WITH pairs AS (
        SELECT early.city, early.slots[17].wind.speed AS x, later.slots[9].wind.speed AS y
        FROM forecasts early ASOF JOIN ({_DEDUPLICATED_SNAPSHOTS}) later
        ON early.city = later.city AND early.issued_at + INTERVAL 24 HOUR >= later.issued_at
        WHERE later.issued_at > early.issued_at + INTERVAL 21 HOUR
    )
    SELECT city, count(*) AS pairs,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
    FROM pairs WHERE isfinite(x) AND isfinite(y) GROUP BY city
"""

REQUEST_METRICS = """
    SELECT count(*) AS rows_seen, count(*) - count(content) AS null_contents,
           max(length(content))::INTEGER AS longest_content, min(ts) AS first_ts, max(ts) AS last_ts
    FROM chat_requests
"""

SKY_CHANGES = """
    SELECT *, lag(description) OVER (PARTITION BY city ORDER BY snapshot_id)
                  AS previous_description,
           CASE previous_description = description WHEN true THEN 'same' WHEN false THEN 'changed'
                                                   ELSE 'first' END AS status
    FROM (SELECT snapshot_id, city, slots[9].weather[1].description AS description FROM forecasts)
    WHERE description IS NOT NULL
"""

# Lower and upper bounds for a watermarked job: the counts excluding and including late rows.
MINUTE_COUNT_BOUNDS = """
    SELECT date_trunc('minute', ts) AS start,
           start + INTERVAL 6 MINUTE < max(max(ts)) OVER () AS is_closed,
           [count_if(route = 'forecast' AND NOT late), count_if(route = 'wind' AND NOT late)]
               AS on_time,
           [count_if(route = 'forecast'), count_if(route = 'wind')] AS requests
    FROM (
        SELECT DISTINCT *, ts <= max(ts) OVER (ORDER BY seq) - INTERVAL 5 MINUTE AS late
        FROM chat_requests
    ) JOIN chat_rules ON content = phrase AND route IN ('forecast', 'wind') GROUP BY start
"""
