-- Tasks ranked by failed attempts
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH t AS (
    SELECT task_id, count(*) AS attempts, count_if(coalesce(status = 'FAILED', false)) AS failed_attempts,
           count(DISTINCT CASE WHEN status = 'FAILED' THEN (dag_id, logical_date) END) AS failed_dates
    FROM run_log GROUP BY task_id
)
SELECT *, CAST(dense_rank() OVER (ORDER BY failed_attempts DESC) AS INTEGER) AS rank FROM t
