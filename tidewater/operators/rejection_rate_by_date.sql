-- Rejected share of the latest successful quality attempt
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
SELECT dag_id, logical_date, rows_processed, rows_rejected,
       CASE WHEN rows_processed + rows_rejected <> 0
            THEN CAST(rows_rejected AS DOUBLE) / (rows_processed + rows_rejected) END AS rejection_rate
FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, logical_date
                                   ORDER BY started_at DESC, created_at DESC, run_id DESC) AS rn
      FROM run_log WHERE task_id = 'validate_dq' AND status = 'SUCCESS')
WHERE rn = 1
