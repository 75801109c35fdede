-- Daily device metrics computed directly in SQL over the raw tables
-- (telemetry_raw, device_master, landing_files), used to check the DataFrame job.
-- White space: Unicode separators, ASCII controls \t..\r, \x1c-\x1f and \x85.
WITH lines AS (
    SELECT source_file, line_no, landing_date, device_id, metric_name,
           regexp_replace(device_id, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS sid,
           regexp_replace(event_timestamp, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS ts_text,
           regexp_replace(metric_value, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS value_text,
           (device_id IS NULL OR regexp_full_match(device_id, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*')
            OR event_timestamp IS NULL OR regexp_full_match(event_timestamp, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*')
            OR metric_name IS NULL OR regexp_full_match(metric_name, '[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS critical_null
    FROM telemetry_raw
    WHERE suffix(source_file, '.csv')
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN value_text IS NULL OR value_text = '' THEN NULL
                WHEN regexp_full_match(value_text, '[+-]?\d+(\.\d+)?') THEN CAST(value_text AS DECIMAL(38, 10)) END AS v,
           (value_text IS NOT NULL AND value_text <> '' AND NOT regexp_full_match(value_text, '[+-]?\d+(\.\d+)?')) AS value_bad
    FROM lines
    WHERE NOT critical_null
),
known AS (
    SELECT device_id, min(delivered_on) AS known_since FROM device_master GROUP BY device_id
),
valid AS (
    SELECT t.* FROM typed t LEFT JOIN known k ON t.sid = k.device_id
    WHERE t.ts IS NOT NULL AND NOT t.value_bad
      AND NOT (t.landing_date >= (SELECT min(delivered_on) FROM device_master)
               AND (k.known_since IS NULL OR k.known_since > t.landing_date))
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY landing_date, device_id, ts, metric_name
                                     ORDER BY source_file DESC, line_no DESC) AS rn
        FROM valid) WHERE rn = 1
),
groups AS (
    SELECT device_id, metric_name, landing_date AS report_date,
           CAST(replace(CAST(CAST(sum(v) AS DECIMAL(38, 10)) AS VARCHAR), '.', '') AS HUGEINT) AS s10,
           count(v) AS n_values,
           max(v) AS max_value, min(v) AS min_value, count(*) AS reading_count
    FROM winners GROUP BY ALL
),
averaged AS (
    SELECT *,
           CASE WHEN n_values > 0 THEN sign(s10) * ((abs(s10) * 20000 + n_values) // (2 * n_values)) END AS q
    FROM groups
),
versions AS (
    SELECT device_id, device_type, location, delivered_on,
           lead(delivered_on) OVER (PARTITION BY device_id ORDER BY delivered_on) AS valid_to
    FROM (SELECT *, row_number() OVER (PARTITION BY device_id, delivered_on
                                       ORDER BY source_file DESC, line_no DESC) AS rn
          FROM device_master) WHERE rn = 1
)
SELECT a.device_id, a.metric_name, a.report_date,
       CAST(CASE WHEN a.q IS NULL THEN NULL
                 ELSE (CASE WHEN a.q < 0 THEN '-' ELSE '' END) || CAST(abs(a.q) // 100000000000000 AS VARCHAR)
                      || '.' || lpad(CAST(abs(a.q) % 100000000000000 AS VARCHAR), 14, '0') END AS DECIMAL(38, 14)) AS avg_value,
       a.max_value, a.min_value, a.reading_count, v.device_type, v.location
FROM averaged a
LEFT JOIN versions v
  ON a.device_id = v.device_id AND v.delivered_on <= a.report_date
 AND (v.valid_to IS NULL OR v.valid_to > a.report_date)
