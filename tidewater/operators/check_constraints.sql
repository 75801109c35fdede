-- Violations of silver's rules in the 2025-03-22 batch
-- The expected result stated in SQL (DuckDB) over the raw tables, used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH lines AS (
    SELECT *,
           regexp_replace(device_id, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS sid,
           ((device_id IS NULL OR regexp_full_match(device_id, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) OR (event_timestamp IS NULL OR regexp_full_match(event_timestamp, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) OR (metric_name IS NULL OR regexp_full_match(metric_name, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*'))) AS crit,
           regexp_replace(event_timestamp, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS ts_text,
           regexp_replace(metric_value, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS value_text
    FROM telemetry_raw
    WHERE suffix(source_file, '.csv')
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN regexp_full_match(value_text, '[+-]?\d+(\.\d+)?') THEN CAST(value_text AS DECIMAL(38, 10)) END AS v,
           (NOT (event_timestamp IS NULL OR regexp_full_match(event_timestamp, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AND (NOT regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               OR try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') IS NULL)) AS ts_bad,
           (NOT (metric_value IS NULL OR regexp_full_match(metric_value, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AND NOT regexp_full_match(value_text, '[+-]?\d+(\.\d+)?')) AS value_bad
    FROM lines
),
known AS (
    SELECT device_id AS kid, min(delivered_on) AS known_since FROM device_master GROUP BY device_id
),
classified AS (
    SELECT t.*,
           coalesce(NOT t.crit AND t.landing_date >= (SELECT min(delivered_on) FROM device_master)
                    AND (k.known_since IS NULL OR k.known_since > t.landing_date), false) AS orphan
    FROM typed t LEFT JOIN known k ON t.sid = k.kid
),
b AS (SELECT * FROM lines WHERE landing_date = DATE '2025-03-22')
SELECT 'device_id_not_null' AS rule, count_if((device_id IS NULL OR regexp_full_match(device_id, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*'))) AS violations FROM b
UNION ALL SELECT 'event_timestamp_not_null', count_if((event_timestamp IS NULL OR regexp_full_match(event_timestamp, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*'))) FROM b
UNION ALL SELECT 'metric_name_not_null', count_if((metric_name IS NULL OR regexp_full_match(metric_name, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*'))) FROM b
UNION ALL SELECT 'key_unique', coalesce(sum(n - 1), 0)::BIGINT FROM (
    SELECT count(*) AS n FROM b WHERE NOT crit GROUP BY device_id, event_timestamp, metric_name)
UNION ALL SELECT 'device_id_max_100', count_if(length(device_id) > 100) FROM b
UNION ALL SELECT 'metric_name_max_200', count_if(length(metric_name) > 200) FROM b
