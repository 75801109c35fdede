-- Data lines, repeated lines and distinct keys per CSV object
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH o AS (
    SELECT path, landing_date FROM landing_files WHERE prefix(path, 'landing/telemetry/') AND suffix(path, '.csv')
),
per_file AS (
    SELECT source_file, count(*) AS data_lines,
           count(*) - count(DISTINCT (device_id, event_timestamp, metric_name, metric_value, unit)) AS repeated_lines,
           count(DISTINCT (device_id, event_timestamp, metric_name)) AS distinct_keys
    FROM telemetry_raw GROUP BY source_file
)
SELECT o.path, o.landing_date, coalesce(p.data_lines, 0)::BIGINT AS data_lines,
       coalesce(p.repeated_lines, 0)::BIGINT AS repeated_lines, coalesce(p.distinct_keys, 0)::BIGINT AS distinct_keys
FROM o LEFT JOIN per_file p ON p.source_file = o.path
