-- Failed attempts grouped by the first line of their message
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH f AS (
    SELECT *, regexp_replace(split_part(error_message, chr(10), 1), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS line1 FROM run_log WHERE status = 'FAILED'
)
SELECT task_id, CASE WHEN error_message IS NULL OR line1 = '' THEN '(none)' ELSE line1 END AS error_class,
       count(*) AS failures, count(DISTINCT dag_id) AS instances, min(started_at) AS first_at, max(started_at) AS last_at
FROM f GROUP BY ALL
