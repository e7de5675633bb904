"""Reference DuckDB SQL for the telemetry queries."""

_READINGS = """
    SELECT DISTINCT * REPLACE (temperature::DOUBLE AS temperature)
    FROM mote_readings WHERE isfinite(temperature)
"""

_LIVE = f"SELECT * FROM ({_READINGS}) WHERE reachable"

_SENDER_KEY = "collector_id, sender_addr"

_LAST_TEN_FRAME = "ROWS BETWEEN 9 PRECEDING AND CURRENT ROW"

_OFFLINE = f"""
    SELECT *, row_number() OVER (PARTITION BY {_SENDER_KEY}, reconnect_seq ORDER BY seq DESC) AS age
    FROM (
        SELECT *,
               min(seq) FILTER (reachable) OVER (PARTITION BY {_SENDER_KEY} ORDER BY seq DESC)
                   AS reconnect_seq
        FROM ({_READINGS})
    )
    WHERE NOT reachable
"""

READING_CHANNELS = f"""
    SELECT seq, {_SENDER_KEY}, temperature,
           CASE WHEN reachable THEN 'live' ELSE 'offline' END AS channel
    FROM ({_READINGS})
"""

OUTAGE_SUMMARIES = f"""
    SELECT reconnect_seq, {_SENDER_KEY}, min(seq) AS first_seq, count(*) AS outage_rows,
           least(count(*), 10)::INTEGER AS kept_rows,
           avg(temperature) FILTER (age <= 10) AS outage_mean
    FROM ({_OFFLINE}) WHERE reconnect_seq IS NOT NULL GROUP BY ALL
"""

MESSAGES = f"""
    SELECT seq, 'live' AS kind, {_SENDER_KEY}, temperature, 1 AS source_rows FROM ({_LIVE})
    UNION ALL
    SELECT reconnect_seq, 'backfill', {_SENDER_KEY}, outage_mean, kept_rows FROM ({OUTAGE_SUMMARIES})
"""

NUMBERED_MESSAGES = f"""
    SELECT * EXCLUDE (source_rows),
           row_number() OVER (PARTITION BY collector_id ORDER BY seq, kind = 'live') AS message_no
    FROM ({MESSAGES})
"""

SENDER_ADMISSIONS = f"""
    SELECT seq, {_SENDER_KEY},
           dense_rank() OVER (PARTITION BY collector_id ORDER BY first_seq) AS sender_no,
           sender_no <= 10 AS admitted
    FROM (SELECT *, min(seq) OVER (PARTITION BY {_SENDER_KEY}) AS first_seq FROM ({_LIVE}))
"""

SENDER_REGISTRY = f"""
    SELECT {_SENDER_KEY}, sender_no::INTEGER AS sender_no, min(seq) AS first_seq, count(*) AS accepted
    FROM ({SENDER_ADMISSIONS}) WHERE admitted GROUP BY ALL
"""

COLLECTED_MESSAGES = f"""
    SELECT seq, kind, {_SENDER_KEY}, temperature,
           avg(nullif(temperature, 0))
               OVER (PARTITION BY collector_id ORDER BY message_no {_LAST_TEN_FRAME}) AS moving_mean
    FROM ({NUMBERED_MESSAGES}) SEMI JOIN ({SENDER_REGISTRY}) USING ({_SENDER_KEY})
"""

COLLECTOR_STATES = f"""
    SELECT collector_id, count(DISTINCT sender_addr)::INTEGER AS admitted_senders,
           count(*) AS accepted, any_value(heard) - count(*) AS ignored,
           last(moving_mean ORDER BY seq, kind = 'live') AS current_mean
    FROM ({COLLECTED_MESSAGES})
    JOIN (SELECT collector_id, count(*) AS heard FROM ({MESSAGES}) GROUP BY ALL)
    USING (collector_id)
    GROUP BY collector_id
"""

LAST_TEN_READINGS = f"""
    SELECT seq, {_SENDER_KEY}, temperature,
           row_number() OVER (PARTITION BY {_SENDER_KEY} ORDER BY seq DESC)::INTEGER AS recency
    FROM ({_READINGS}) QUALIFY recency <= 10
"""

NETWORK_MOVING_MEAN = f"""
    SELECT seq, count(nullif(temperature, 0)) OVER recent::INTEGER AS nonzero_count,
           avg(nullif(temperature, 0)) OVER recent AS moving_mean
    FROM ({_LIVE}) WINDOW recent AS (ORDER BY seq {_LAST_TEN_FRAME})
"""

COLLECTOR_MOVING_MEAN = f"""
    SELECT seq, collector_id,
           avg(nullif(temperature, 0)) OVER (PARTITION BY collector_id ORDER BY seq {_LAST_TEN_FRAME})
               AS moving_mean
    FROM ({_LIVE})
"""

TEMPERATURE_ALERTS = f"""
    SELECT *,
           (lag(moving_mean) OVER (PARTITION BY collector_id ORDER BY seq) > 19) IS NOT TRUE
               AS is_new
    FROM ({COLLECTOR_MOVING_MEAN}) QUALIFY moving_mean > 19
"""

HOURLY_MEANS = f"""
    SELECT collector_id, to_timestamp(floor(epoch_us(ts) / 36e8) * 3600) AS hour_start,
           count(*) AS readings, count(*) FILTER (temperature = 0) AS zeros,
           avg(temperature) AS mean_all, avg(nullif(temperature, 0)) AS mean_nonzero
    FROM ({_READINGS}) GROUP BY ALL
"""

SENDER_AVAILABILITY = f"""
    SELECT {_SENDER_KEY}, count(*) AS readings, count(*) FILTER (reachable) AS live,
           count(*) FILTER (age = 1) AS outages,
           count(*) FILTER (age <= 10 AND reconnect_seq IS NOT NULL) AS summarized,
           count(*) FILTER (age <= 10 AND reconnect_seq IS NULL) AS pending,
           count(*) FILTER (age > 10) AS overwritten
    FROM ({_LIVE} UNION ALL BY NAME {_OFFLINE}) GROUP BY ALL
"""

LATE_READINGS = f"""
    SELECT seq, {_SENDER_KEY}, is_late,
           avg(temperature) FILTER (NOT is_late) OVER (PARTITION BY {_SENDER_KEY} ORDER BY seq)
               AS sender_mean
    FROM (
        SELECT *, (ts <= max(ts) OVER earlier) IS TRUE AS is_late FROM ({_READINGS})
        WINDOW earlier AS (
            PARTITION BY {_SENDER_KEY} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
"""

INGEST_AUDIT = """
    SELECT collector_id, make_timestamp(epoch_us(ts))::DATE AS reading_date, count(*) AS landed,
           count(*) - count(DISTINCT seq) AS repeats,
           count(DISTINCT seq) FILTER (isfinite(temperature) IS NOT TRUE) AS rejected,
           count(DISTINCT seq) FILTER (isfinite(temperature)) AS "stored"
    FROM mote_readings GROUP BY ALL
"""

SORTED_TEMPERATURES = """
    SELECT collector_id, list(temperature::DOUBLE ORDER BY temperature)
    FROM (SELECT DISTINCT * FROM mote_readings)
    WHERE isfinite(temperature) AND temperature <> 0 GROUP BY ALL
"""

OUTAGE_EXAMPLES = """
    SELECT seq, reachable,
           NOT lead(reachable) OVER (PARTITION BY collector_id, sender_addr ORDER BY seq) AS offline
    FROM (SELECT DISTINCT * FROM mote_readings) QUALIFY offline IS NOT NULL ORDER BY seq
"""
