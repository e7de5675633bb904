"""Reference DuckDB SQL for the expected results of the dispatch queries."""

_READINGS = (
    "SELECT seq, sensor_id, temperature FROM dispatch_messages WHERE kind = 'reading'"
)

_BUCKETS = "SELECT unnest([0, 1, 2]) AS bucket"

_PERIODS = """
    SELECT 0::BIGINT AS period_no, 'sticky' AS policy
    UNION ALL
    SELECT row_number() OVER (ORDER BY seq),
           CASE WHEN policy_code = 1 THEN 'sticky' ELSE 'round_robin' END
    FROM dispatch_messages WHERE kind = 'policy'
"""

_ASSIGNED = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (kind = 'policy') OVER (ORDER BY seq) AS period_no
        FROM dispatch_messages
    ), tagged AS (
        SELECT *,
               CASE policy WHEN 'sticky' THEN min(seq) OVER (PARTITION BY policy, sensor_id)
                           ELSE seq END AS dealt_at
        FROM numbered JOIN ({_PERIODS}) USING (period_no) WHERE kind = 'reading'
    )
    SELECT seq, sensor_id, temperature, policy, period_no,
           ((dense_rank() OVER (PARTITION BY policy ORDER BY dealt_at) - 1) % 3)::INTEGER AS bucket
    FROM tagged
"""

_RUNNING_WINDOW = "WINDOW so_far AS (PARTITION BY bucket ORDER BY seq)"

VALIDATED_READINGS = f"""
    SELECT *,
           CASE WHEN temperature IS NULL THEN 'missing'
                WHEN temperature < 0 THEN 'negative' ELSE 'valid' END AS verdict
    FROM ({_READINGS})
"""

FIRST_SEEN = f"""
    SELECT sensor_id, min(seq) AS first_seq, row_number() OVER (ORDER BY min(seq)) AS arrival_no
    FROM ({_READINGS}) GROUP BY sensor_id
"""

ROUND_ROBIN_BUCKETS = f"""
    SELECT seq, sensor_id, ((row_number() OVER (ORDER BY seq) - 1) % 3)::INTEGER AS bucket
    FROM ({_READINGS})
"""

STICKY_BUCKETS = f"""
    SELECT seq, r.sensor_id, ((arrival_no - 1) % 3)::INTEGER AS bucket
    FROM ({_READINGS}) r JOIN ({FIRST_SEEN}) f ON r.sensor_id IS NOT DISTINCT FROM f.sensor_id
"""

ACTIVE_POLICIES = f"SELECT seq, sensor_id, policy, period_no FROM ({_ASSIGNED})"

POLICY_BUCKETS = f"SELECT seq, sensor_id, policy, bucket FROM ({_ASSIGNED})"

ROUTED_READINGS = f"SELECT * EXCLUDE (period_no) FROM ({_ASSIGNED})"

BUCKET_LOAD = f"""
    WITH loads AS (
        SELECT bucket, count(readings) AS sensors, coalesce(sum(readings), 0)::BIGINT AS readings
        FROM ({_BUCKETS}) LEFT JOIN (
            SELECT bucket, sensor_id, count(*) AS readings FROM ({STICKY_BUCKETS}) GROUP BY ALL
        ) USING (bucket)
        GROUP BY bucket
    )
    SELECT *, max(sensors) OVER () - min(sensors) OVER () AS sensor_spread,
           max(readings) OVER () - min(readings) OVER () AS reading_spread
    FROM loads
"""

MEAN_BY_BUCKET = f"""
    SELECT bucket, count(*) FILTER (temperature >= 0) AS accepted,
           count(seq) - accepted AS rejected,
           avg(temperature) FILTER (temperature >= 0) AS bucket_mean
    FROM ({_BUCKETS}) LEFT JOIN ({_ASSIGNED}) USING (bucket)
    GROUP BY bucket
"""

RUNNING_BUCKET_MEAN = f"""
    SELECT seq, bucket, count(*) OVER so_far AS bucket_count,
           avg(temperature) OVER so_far AS bucket_mean
    FROM ({_ASSIGNED}) WHERE temperature >= 0 {_RUNNING_WINDOW}
"""

DISPATCHED_MEANS = f"""
    SELECT * EXCLUDE (cents), printf('%d.%02d', cents // 100, cents % 100) AS mean_text
    FROM (
        SELECT *, avg(temperature) OVER so_far AS bucket_mean,
               ((1000 * sum(temperature) OVER so_far // count(*) OVER so_far + 5) // 10)::BIGINT
                   AS cents
        FROM ({ROUTED_READINGS}) WHERE temperature >= 0 {_RUNNING_WINDOW}
    )
"""

RUNNING_SENSOR_MEAN = f"""
    SELECT seq, sensor_id, count(*) OVER so_far AS valid_count,
           avg(temperature) OVER so_far AS sensor_mean
    FROM ({_READINGS}) WHERE temperature >= 0
    WINDOW so_far AS (PARTITION BY sensor_id ORDER BY seq)
"""

POLICY_PERIOD_BALANCE = f"""
    SELECT period_no, policy,
           count(*) FILTER (bucket = 0) AS bucket_0,
           count(*) FILTER (bucket = 1) AS bucket_1,
           count(*) FILTER (bucket = 2) AS bucket_2,
           greatest(bucket_0, bucket_1, bucket_2) - least(bucket_0, bucket_1, bucket_2) AS spread
    FROM ({_PERIODS}) LEFT JOIN ({_ASSIGNED}) USING (period_no, policy)
    GROUP BY period_no, policy
"""

FAULTY_SENSORS = f"""
    SELECT sensor_id, count(*) AS readings, count(*) FILTER (verdict <> 'valid') AS rejected,
           min(seq) FILTER (verdict <> 'valid') AS first_rejected_seq,
           count(*) FILTER (valid_from_here = 0) AS trailing_rejected
    FROM (
        SELECT *,
               count(*) FILTER (verdict = 'valid') OVER (PARTITION BY sensor_id ORDER BY seq DESC)
                   AS valid_from_here
        FROM ({VALIDATED_READINGS})
    )
    GROUP BY sensor_id HAVING rejected > 0
"""
