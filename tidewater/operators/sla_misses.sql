-- Task-date pairs that missed their time budget
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH pairs AS (SELECT DISTINCT dag_id, logical_date FROM run_log),
budgets AS (SELECT * FROM (VALUES ('extract_s3', 60), ('load_bronze', 60), ('validate_dq', 30),
                                 ('load_silver', 60), ('refresh_gold', 30)) b(task_id, minutes)),
ok AS (SELECT dag_id, logical_date, task_id, min(finished_at) AS first_success FROM run_log
       WHERE status = 'SUCCESS' GROUP BY ALL),
w AS (SELECT p.dag_id, p.logical_date, b.task_id,
             CAST(p.logical_date AS TIMESTAMP) + INTERVAL 28 HOUR + to_minutes(CAST(b.minutes AS BIGINT)) AS deadline
      FROM pairs p, budgets b)
SELECT w.dag_id, w.logical_date, w.task_id, w.deadline, ok.first_success
FROM w LEFT JOIN ok ON ok.dag_id IS NOT DISTINCT FROM w.dag_id AND ok.logical_date IS NOT DISTINCT FROM w.logical_date AND ok.task_id = w.task_id
WHERE ok.first_success IS NULL OR ok.first_success > w.deadline
