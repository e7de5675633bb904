"""Reference DuckDB SQL for the refinement queries. Every round updates every point."""

_POINTS = "SELECT point_id, x::DOUBLE AS x FROM points WHERE isfinite(x)"

_ANCHOR_LIST = "SELECT list({'anchor_id': anchor_id, 'ax': ax::DOUBLE}) FROM anchors"

_NEAREST = """
    list_min([{'distance': abs(a.ax - x), 'anchor_id': a.anchor_id, 'ax': a.ax} FOR a IN listed])
"""

_WITH_ANCHORS = f"SELECT *, ({_ANCHOR_LIST}) AS listed FROM ({_POINTS})"

_NEW_X = f"x + 0.01 * ({_NEAREST}.ax - x) + 0.012 * (avg(x) OVER () - x)"

_ROUNDS = f"""
    WITH RECURSIVE moved AS (
        SELECT -1 AS round_no, * FROM ({_POINTS})
        UNION ALL
        SELECT round_no + 1, point_id, {_NEW_X}
        FROM (SELECT *, ({_ANCHOR_LIST}) AS listed FROM moved WHERE round_no < 499)
    )
"""

NEAREST_ANCHORS = f"""
    SELECT point_id, nearest.anchor_id, nearest.distance, 0.01 * (nearest.ax - x) AS pull
    FROM (SELECT *, {_NEAREST} AS nearest FROM ({_WITH_ANCHORS}))
"""

GLOBAL_MEAN = f"""
    SELECT count(*) AS usable, (SELECT count(*) FROM points) - usable AS unusable, avg(x) AS mean_x
    FROM ({_POINTS})
"""

OFFSETS_FROM_MEAN = f"""
    SELECT point_id, avg(x) OVER () AS mean_x, x - mean_x AS deviation FROM ({_POINTS})
"""

SHRUNK_POINTS = f"SELECT point_id, x, {_NEW_X} AS new_x FROM ({_WITH_ANCHORS})"

MEAN_TRACE = f"""
    {_ROUNDS}
    SELECT round_no::INTEGER AS round_no, avg(x) AS mean_x
    FROM range(500) rounds(round_no) LEFT JOIN moved USING (round_no)
    GROUP BY ALL
"""

REFINED_POINTS = f"""
    {_ROUNDS}
    SELECT point_id, x AS final_x, {_NEAREST}.anchor_id AS anchor_id
    FROM (SELECT *, ({_ANCHOR_LIST}) AS listed FROM moved WHERE round_no = 499)
"""

FITTED_ANCHORS = f"""
    WITH RECURSIVE fitted AS (
        SELECT 0 AS rounds, anchor_id, ax::DOUBLE AS ax, 0::BIGINT AS point_count FROM anchors
        UNION ALL
        SELECT rounds + 1, anchor_id, coalesce(avg(x), ax), count(x)
        FROM fitted LEFT JOIN (
            SELECT x, {_NEAREST}.anchor_id AS anchor_id
            FROM (SELECT x, (SELECT list(fitted) FROM fitted) AS listed FROM ({_POINTS}))
        ) USING (anchor_id)
        WHERE rounds < 20 GROUP BY rounds, anchor_id, ax
    )
    SELECT anchor_id, ax AS fitted_ax, point_count FROM fitted WHERE rounds = 20
"""
