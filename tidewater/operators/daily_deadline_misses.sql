-- Dates whose gold was not published by 06:00 the next day
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH pairs AS (SELECT DISTINCT dag_id, logical_date FROM run_log),
g AS (SELECT dag_id, logical_date, min(finished_at) AS gold_done FROM run_log
      WHERE task_id = 'refresh_gold' AND status = 'SUCCESS' GROUP BY ALL),
f AS (SELECT dag_id, logical_date, arg_max_null(task_id, (started_at, run_id)) AS failed_task FROM run_log
      WHERE status = 'FAILED' GROUP BY ALL),
j AS (SELECT p.*, g.gold_done, f.failed_task, CAST(p.logical_date AS TIMESTAMP) + INTERVAL 30 HOUR AS deadline
      FROM pairs p LEFT JOIN g ON g.dag_id IS NOT DISTINCT FROM p.dag_id AND g.logical_date IS NOT DISTINCT FROM p.logical_date
      LEFT JOIN f ON f.dag_id IS NOT DISTINCT FROM p.dag_id AND f.logical_date IS NOT DISTINCT FROM p.logical_date)
SELECT dag_id, logical_date, gold_done,
       CASE WHEN gold_done IS NOT NULL THEN (epoch_us(gold_done) - epoch_us(deadline)) // 60000000 END AS minutes_late,
       failed_task
FROM j WHERE gold_done IS NULL OR gold_done > deadline
