-- Devices listed more than once in one master extract
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
SELECT source_file, device_id, min(delivered_on) AS delivered_on, count(*) AS lines,
       count(DISTINCT (device_type, location, owner_id, active)) > 1 AS differing, max(line_no) AS kept_line
FROM device_master GROUP BY source_file, device_id HAVING count(*) >= 2
