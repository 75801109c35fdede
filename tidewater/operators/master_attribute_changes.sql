-- Attribute changes between successive extracts
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH r AS (
    SELECT * FROM (
        SELECT d.device_id, d.delivered_on, d.source_file, d.device_type, d.location, d.owner_id,
               CASE WHEN f.header IS NOT NULL AND NOT list_contains(string_split(f.header, ','), 'active') THEN 'true'
                    WHEN coalesce(lower(d.active) = 'true', false) THEN 'true' ELSE 'false' END AS active,
               row_number() OVER (PARTITION BY d.source_file, d.device_id ORDER BY d.line_no DESC) AS rn
        FROM device_master d LEFT JOIN landing_files f ON f.path = d.source_file)
    WHERE rn = 1
),
p AS (
    SELECT *, lag(device_type) OVER w AS p_type, lag(location) OVER w AS p_loc, lag(owner_id) OVER w AS p_owner,
           lag(active) OVER w AS p_active, lag(1) OVER w AS has_prev
    FROM r WINDOW w AS (PARTITION BY device_id ORDER BY delivered_on, source_file)
)
SELECT device_id, delivered_on, 'device_type' AS field, p_type AS old_value, device_type AS new_value FROM p
WHERE has_prev IS NOT NULL AND p_type IS DISTINCT FROM device_type
UNION ALL SELECT device_id, delivered_on, 'location', p_loc, location FROM p WHERE has_prev IS NOT NULL AND p_loc IS DISTINCT FROM location
UNION ALL SELECT device_id, delivered_on, 'owner_id', p_owner, owner_id FROM p WHERE has_prev IS NOT NULL AND p_owner IS DISTINCT FROM owner_id
UNION ALL SELECT device_id, delivered_on, 'active', p_active, active FROM p WHERE has_prev IS NOT NULL AND p_active IS DISTINCT FROM active
