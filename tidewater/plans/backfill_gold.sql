-- Gold after backfilling 2025-02-01..2025-04-01, without refresh times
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
), versions AS (
    SELECT m.*, lead(delivered_on) OVER (PARTITION BY device_id ORDER BY delivered_on) AS valid_to
    FROM (SELECT d.*,
                 CASE WHEN f.header IS NOT NULL AND NOT list_contains(string_split(f.header, ','), 'active') THEN true
                      ELSE coalesce(lower(d.active) = 'true', false) END AS active_flag,
                 row_number() OVER (PARTITION BY d.device_id, d.delivered_on
                                    ORDER BY d.source_file DESC, d.line_no DESC) AS rn
          FROM device_master d LEFT JOIN landing_files f ON f.path = d.source_file) m
    WHERE rn = 1
), batch AS (
    SELECT landing_date, count(*) AS n, count_if(ts_bad OR value_bad) AS bad, count_if(crit) AS c
    FROM typed WHERE landing_date BETWEEN DATE '2025-02-01' AND DATE '2025-04-01' GROUP BY landing_date
),
objs AS (
    SELECT landing_date, count(*) AS o FROM landing_files WHERE prefix(path, 'landing/telemetry/') AND suffix(path, '.csv') GROUP BY landing_date
),
gated AS (
    SELECT b.landing_date FROM batch b JOIN objs o ON o.landing_date = b.landing_date
    WHERE b.bad = 0 AND b.n > 0 AND CAST(b.c AS DOUBLE) / b.n <= 0.05
      AND (SELECT min(delivered_on) FROM device_master) <= b.landing_date
),
winners AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (PARTITION BY landing_date, device_id, ts, metric_name
                                       ORDER BY source_file DESC, line_no DESC) AS rn
        FROM classified c
        WHERE NOT crit AND NOT orphan AND landing_date IN (SELECT landing_date FROM gated))
    WHERE rn = 1
),
final_silver AS (
    SELECT * FROM (
        SELECT w.*, row_number() OVER (PARTITION BY device_id, ts, metric_name
                                       ORDER BY landing_date DESC, source_file DESC, line_no DESC) AS rn2
        FROM winners w)
    WHERE rn2 = 1
),
gold AS (
    SELECT a.device_id, a.metric_name, a.report_date, a.avg_value, a.max_value, a.min_value, a.reading_count, ve.device_type, ve.location
    FROM (SELECT device_id, metric_name, report_date, CAST(CASE WHEN q IS NULL THEN NULL
                 ELSE (CASE WHEN q < 0 THEN '-' ELSE '' END) || CAST(abs(q) // 100000000000000 AS VARCHAR)
                      || '.' || lpad(CAST(abs(q) % 100000000000000 AS VARCHAR), 14, '0') END AS DECIMAL(38, 14)) AS avg_value, max_value, min_value, reading_count
    FROM (SELECT *, CASE WHEN nv > 0 THEN sign(s10) * ((abs(s10) * 20000 + nv) // (2 * nv)) END AS q
          FROM (SELECT device_id, metric_name, landing_date AS report_date,
                       CAST(replace(CAST(CAST(sum(v) AS DECIMAL(38, 10)) AS VARCHAR), '.', '') AS HUGEINT) AS s10,
                       count(v) AS nv, max(v) AS max_value, min(v) AS min_value, count(*) AS reading_count
                FROM winners GROUP BY device_id, metric_name, landing_date))) a
    LEFT JOIN versions ve ON a.device_id = ve.device_id AND ve.delivered_on <= a.report_date
         AND (ve.valid_to IS NULL OR ve.valid_to > a.report_date)
)
SELECT device_id, metric_name, report_date, avg_value, max_value, min_value, reading_count, device_type, location
FROM gold
