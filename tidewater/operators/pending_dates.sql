-- Dates of 2025-02-01..2025-04-01 without a successful gold refresh
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH dates AS (SELECT CAST(d AS DATE) AS landing_date FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) t(d)),
inst AS (SELECT DISTINCT dag_id FROM run_log WHERE dag_id IS NOT NULL)
SELECT i.dag_id, d.landing_date AS logical_date FROM inst i, dates d
WHERE NOT EXISTS (SELECT 1 FROM run_log r WHERE r.dag_id = i.dag_id AND r.task_id = 'refresh_gold'
                  AND r.status = 'SUCCESS' AND r.logical_date = d.landing_date)
