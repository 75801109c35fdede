-- CSV objects of the 2025-03-22 landing folder
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
SELECT path, file_name, size_bytes FROM landing_files
WHERE landing_date = DATE '2025-03-22' AND prefix(path, 'landing/telemetry/') AND suffix(path, '.csv')
