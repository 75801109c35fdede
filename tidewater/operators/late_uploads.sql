-- CSV objects uploaded after the scheduled 04:00 run
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH o AS (
    SELECT path, landing_date, uploaded_at, CAST(landing_date AS TIMESTAMP) + INTERVAL 28 HOUR AS run_start
    FROM landing_files WHERE prefix(path, 'landing/telemetry/') AND suffix(path, '.csv')
)
SELECT path, landing_date, uploaded_at, (epoch_us(uploaded_at) - epoch_us(run_start)) // 60000000 AS minutes_late
FROM o WHERE uploaded_at > run_start
