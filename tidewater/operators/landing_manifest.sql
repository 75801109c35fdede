-- CSV objects and bytes per date of 2025-02-01..2025-04-01
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH dates AS (SELECT CAST(d AS DATE) AS landing_date FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) t(d)),
o AS (SELECT landing_date, count(*) AS n, sum(size_bytes) AS b FROM landing_files WHERE prefix(path, 'landing/telemetry/') AND suffix(path, '.csv') GROUP BY landing_date)
SELECT d.landing_date, coalesce(o.n, 0)::BIGINT AS csv_objects, coalesce(o.b, 0)::BIGINT AS csv_bytes
FROM dates d LEFT JOIN o ON o.landing_date = d.landing_date
