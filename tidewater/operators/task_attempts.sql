-- Attempts, failures and final outcome per instance, task and date
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
SELECT dag_id, task_id, logical_date, count(*) AS attempts, count_if(coalesce(status = 'FAILED', false)) AS failed_attempts,
       bool_or(coalesce(status = 'SUCCESS', false)) AS succeeded, arg_max_null(status, (started_at, created_at, run_id)) AS last_status,
       min(started_at) AS first_started, max(finished_at) AS last_finished
FROM run_log GROUP BY dag_id, task_id, logical_date
