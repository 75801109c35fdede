-- Current device table after every extract up to 2025-03-22
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH versions AS (
    SELECT m.*, lead(delivered_on) OVER (PARTITION BY device_id ORDER BY delivered_on) AS valid_to
    FROM (SELECT d.*,
                 CASE WHEN f.header IS NOT NULL AND NOT list_contains(string_split(f.header, ','), 'active') THEN true
                      ELSE coalesce(lower(d.active) = 'true', false) END AS active_flag,
                 row_number() OVER (PARTITION BY d.device_id, d.delivered_on
                                    ORDER BY d.source_file DESC, d.line_no DESC) AS rn
          FROM device_master d LEFT JOIN landing_files f ON f.path = d.source_file) m
    WHERE rn = 1
)
SELECT device_id, device_type, location, owner_id, active_flag AS active, delivered_on FROM versions
WHERE delivered_on <= DATE '2025-03-22' AND (valid_to IS NULL OR valid_to > DATE '2025-03-22')
