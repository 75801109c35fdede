-- Header differences of each telemetry CSV object
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH o AS (
    SELECT path, landing_date, string_split(header, ',') AS h FROM landing_files
    WHERE prefix(path, 'landing/telemetry/') AND suffix(path, '.csv') AND header IS NOT NULL
)
SELECT path, landing_date, CAST(len(h) AS INTEGER) AS column_count,
       list_filter(h, lambda x: list_contains(['device_id', 'event_timestamp', 'metric_name', 'metric_value', 'unit'], x)) <> list_filter(['device_id', 'event_timestamp', 'metric_name', 'metric_value', 'unit'], lambda x: list_contains(h, x)) AS reordered,
       list_contains(h, 'unit') AS has_unit,
       array_to_string(list_sort(list_filter(h, lambda x: NOT list_contains(['device_id', 'event_timestamp', 'metric_name', 'metric_value', 'unit'], x))), ',') AS extra_columns,
       array_to_string(list_sort(list_filter(h, lambda x: NOT list_contains(['device_id', 'event_timestamp', 'metric_name', 'metric_value', 'unit'], x) AND prefix(x, '_'))), ',') AS ignored_columns
FROM o
