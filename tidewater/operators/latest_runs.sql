-- The three most recently started attempts
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
SELECT run_id, dag_id, task_id, logical_date, status, rows_processed, rows_rejected, duration_seconds,
       started_at, finished_at, error_message
FROM run_log ORDER BY started_at DESC NULLS FIRST, run_id ASC LIMIT 3
