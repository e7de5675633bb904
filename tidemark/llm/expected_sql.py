"""DuckDB reference SQL for the expected results of corpus queries that SQL can express."""

# A run qualifies at 40 characters, so runs of up to 40 lines are enough to cover all longer ones.
# A unique line is never in a duplicate run, so splitting the texts there keeps the suffixes short.
LINE_DEDUP = """
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM split
), filled AS (
    SELECT doc_id, n, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content != ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY content) AS times FROM filled
), segments AS (
    SELECT *, count_if(times = 1) OVER (PARTITION BY doc_id ORDER BY n) AS segment
    FROM counted QUALIFY times > 1
), suffixes AS (
    SELECT doc_id, n, list(n) OVER onward AS numbers, list(hash(content)) OVER onward AS ids,
        list(length(content)) OVER onward AS sizes
    FROM segments
    WINDOW onward AS (
        PARTITION BY doc_id, segment ORDER BY n ROWS BETWEEN CURRENT ROW AND 39 FOLLOWING
    )
), runs AS (
    SELECT *, generate_subscripts(ids, 1) AS depth FROM suffixes
), later AS (
    SELECT doc_id, numbers, depth FROM runs WHERE list_sum(sizes[:depth]) >= 40
    QUALIFY row_number() OVER (PARTITION BY ids[:depth] ORDER BY doc_id, n) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(numbers[1], numbers[depth] + 1)) AS n, true AS gone
    FROM later
), edited AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, n) GROUP BY doc_id
)
SELECT doc_id, edited.text, CASE WHEN documents.text != '' THEN n_lines ELSE 0 END AS n_lines,
    coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN edited USING (doc_id)
"""
