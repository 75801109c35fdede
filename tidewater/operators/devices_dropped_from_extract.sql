-- Current devices their folder's latest extract no longer lists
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
),
cur AS (SELECT *, regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder FROM versions
        WHERE delivered_on <= DATE '2025-04-01' AND (valid_to IS NULL OR valid_to > DATE '2025-04-01')),
files AS (SELECT DISTINCT source_file, delivered_on, regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder
          FROM device_master WHERE delivered_on <= DATE '2025-04-01'),
latest AS (SELECT f.folder, f.source_file FROM files f
           WHERE f.delivered_on = (SELECT max(delivered_on) FROM files g WHERE g.folder = f.folder))
SELECT c.device_id, c.delivered_on AS last_delivered, c.active_flag AS active
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM latest l JOIN device_master m ON m.source_file = l.source_file
                  WHERE l.folder = c.folder AND m.device_id IS NOT DISTINCT FROM c.device_id)
