"""Reference DuckDB SQL for the expected results of the keyed log queries."""

DECODED_RECORDS = """
    SELECT *,
           try(decode(key_bytes)) AS record_key,
           CASE WHEN octet_length(value_bytes) = 4 THEN value_bytes::BIT::INTEGER END
               AS record_value
    FROM log_records
"""

ABOVE_THRESHOLD = f"""
    SELECT seq, log_partition, log_offset, record_key, record_value
    FROM ({DECODED_RECORDS}) WHERE record_value > 500
"""

PRINTED_LINES = f"""
    SELECT * EXCLUDE (seq),
           concat_ws(chr(9), log_partition, log_offset, coalesce(record_key, 'null'), record_value)
               AS line
    FROM ({ABOVE_THRESHOLD})
"""

TRANSCODED_LOG = f"""
    SELECT log_partition, log_offset, record_key, record_value,
           (key_bytes IS NOT NULL AND record_key IS NULL)
               OR (value_bytes IS NOT NULL AND record_value IS NULL) AS is_broken,
           CASE WHEN record_key IS NOT NULL THEN hex(key_bytes) END AS key_hex,
           CASE WHEN record_value IS NOT NULL THEN hex(value_bytes) END AS value_hex
    FROM ({DECODED_RECORDS})
"""

COUNT_BY_KEY = (
    f"SELECT record_key, count(*) AS record_count FROM ({DECODED_RECORDS}) GROUP BY ALL"
)

TOP_KEYS = (
    f"SELECT * FROM ({COUNT_BY_KEY}) QUALIFY record_count = max(record_count) OVER ()"
)

TOP_KEY_LINES = f"""
    SELECT *, coalesce(record_key, 'null') || chr(9) || record_count AS line FROM ({TOP_KEYS})
"""

RUNNING_COUNT = f"""
    SELECT *, max(key_count) OVER (ORDER BY seq) AS max_count
    FROM (
        SELECT seq, record_key, count(*) OVER (PARTITION BY record_key ORDER BY seq) AS key_count
        FROM ({DECODED_RECORDS})
    )
"""

RUNNING_TOP_KEYS = f"""
    WITH counted AS ({RUNNING_COUNT})
    SELECT now.seq, leader.record_key, now.max_count AS record_count
    FROM counted now
    JOIN counted leader ON leader.key_count = now.max_count AND leader.seq <= now.seq
"""

TOP_KEY_INTERVALS = f"""
    WITH led AS (
        SELECT *, record_no - row_number() OVER (PARTITION BY record_key ORDER BY seq) AS reign
        FROM ({RUNNING_TOP_KEYS})
        JOIN (SELECT seq, row_number() OVER (ORDER BY seq) AS record_no FROM log_records)
        USING (seq)
    )
    SELECT record_key, min(seq) AS from_seq, max(seq) AS to_seq, count(*) AS records_led,
           max(seq) = (SELECT max(seq) FROM log_records) AS is_current
    FROM led GROUP BY record_key, reign
"""

LATEST_VALUES = f"""
    SELECT record_key, seq, record_value
    FROM ({DECODED_RECORDS}) WHERE record_key IS NOT NULL AND record_value IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY record_key)
"""

LOG_PARTITION_AUDIT = """
    WITH marked AS (
        SELECT *,
               log_offset - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset)
                   AS step,
               count(DISTINCT log_partition) OVER (PARTITION BY key_bytes) AS homes
        FROM log_records
    )
    SELECT log_partition, count(*) AS record_count,
           min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           count(*) FILTER (step > 1) AS offset_gaps,
           count(DISTINCT key_bytes) AS distinct_keys,
           count(DISTINCT key_bytes) FILTER (homes > 1) AS stray_keys,
           count(*) FILTER (octet_length(value_bytes) IS DISTINCT FROM 4) AS broken_values
    FROM marked GROUP BY ALL
"""

CONSUMER_PROGRESS = f"""
    SELECT consumer, log_partition, count(*) AS records_read, max(log_offset) AS last_offset,
           count(*) FILTER (consumer = 'counter' OR record_value > 500) AS records_kept
    FROM (SELECT *, unnest(['printer', 'counter']) AS consumer FROM ({DECODED_RECORDS}))
    GROUP BY ALL
"""

PUBLISHED_RECORDS = f"""
    SELECT seq, record_key, record_value FROM ({DECODED_RECORDS})
    WHERE record_value IS NOT NULL ORDER BY seq
"""
