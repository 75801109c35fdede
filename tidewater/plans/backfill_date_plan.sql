-- Per-date task verdicts of a backfill of 2025-02-01..2025-04-01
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
), dates AS (SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) t(d)),
pobjs AS (SELECT landing_date, count(*) AS o FROM landing_files WHERE prefix(path, 'landing/telemetry/') AND suffix(path, '.csv') GROUP BY landing_date),
deliv AS (SELECT delivered_on, count(*) AS n FROM device_master GROUP BY delivered_on),
mrows AS (SELECT d, (SELECT n FROM deliv WHERE delivered_on = (SELECT max(delivered_on) FROM deliv WHERE delivered_on <= d)) AS m
          FROM dates),
st AS (SELECT landing_date, count(*) AS n, count_if(ts_bad OR value_bad) AS bad, count_if(crit) AS c,
              count_if(NOT crit AND NOT orphan) AS v
       FROM classified GROUP BY landing_date),
plan AS (
    SELECT dates.d AS logical_date, coalesce(pobjs.o, 0) AS csv_objects, coalesce(mrows.m, 0) AS master_rows,
           coalesce(st.n, 0) AS lines, coalesce(st.bad, 0) AS malformed, coalesce(st.c, 0) AS critical,
           coalesce(st.v, 0) AS valid_lines, coalesce(st.n, 0) - coalesce(st.v, 0) AS rejected_lines
    FROM dates LEFT JOIN pobjs ON pobjs.landing_date = dates.d LEFT JOIN mrows ON mrows.d = dates.d
    LEFT JOIN st ON st.landing_date = dates.d
),
verdicts AS (
    SELECT *, csv_objects > 0 AS extract_ok, master_rows > 0 AS master_ok,
           csv_objects > 0 AND master_rows > 0 AND malformed = 0 AS bronze_ok,
           csv_objects > 0 AND master_rows > 0 AND malformed = 0 AND lines > 0
               AND CAST(critical AS DOUBLE) / lines <= 0.05 AS gate_ok
    FROM plan
)
SELECT logical_date, csv_objects, master_rows, lines, malformed, critical, valid_lines, rejected_lines,
       extract_ok, master_ok, bronze_ok, gate_ok
FROM verdicts
