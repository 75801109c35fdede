-- Attempts and durations per task
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
SELECT task_id, count(*) AS attempts, avg(CAST(duration_seconds AS DOUBLE)) AS avg_seconds,
       max(duration_seconds) AS max_seconds
FROM run_log GROUP BY task_id
