-- Dates without CSV objects or without data lines
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH dates AS (SELECT CAST(d AS DATE) AS landing_date FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) t(d)),
o AS (SELECT landing_date, count(*) AS n FROM landing_files WHERE prefix(path, 'landing/telemetry/') AND suffix(path, '.csv') GROUP BY landing_date),
l AS (SELECT landing_date, count(*) AS n FROM telemetry_raw WHERE suffix(source_file, '.csv') GROUP BY landing_date),
j AS (SELECT d.landing_date, coalesce(o.n, 0)::BIGINT AS csv_objects, coalesce(l.n, 0)::BIGINT AS data_lines
      FROM dates d LEFT JOIN o ON o.landing_date = d.landing_date LEFT JOIN l ON l.landing_date = d.landing_date)
SELECT *, CASE WHEN csv_objects = 0 THEN 'no_objects' ELSE 'header_only' END AS problem
FROM j WHERE csv_objects = 0 OR data_lines = 0
