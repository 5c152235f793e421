-- Days of 2025-09-01..2025-12-31 that are missing, empty or fetched before they ended.
WITH latest AS (
    SELECT date, max(fetched_at) AS fetched_at FROM passages GROUP BY date
), batch AS (
    SELECT p.* FROM passages p JOIN latest l ON p.date = l.date AND p.fetched_at = l.fetched_at
), parsed AS (
    SELECT *, trim(time) AS t,
           regexp_full_match(coalesce(trim(time), ''), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
           AND try_cast(split_part(trim(time), ':', 1) AS INTEGER) <= 23 AS time_ok
    FROM batch
), stored AS (
    SELECT boxID AS box_id,
           CAST(date AS DATE) + to_seconds(
               try_cast(split_part(t, ':', 1) AS INTEGER) * 3600
             + try_cast(split_part(t, ':', 2) AS INTEGER) * 60
             + try_cast(split_part(t, ':', 3) AS INTEGER)) AS ts,
           entryVelocity AS entry_velocity, averageVelocity AS average_velocity,
           CAST(date AS DATE) AS measure_date, fetched_at
    FROM parsed WHERE boxID IS NOT NULL AND time_ok
), days AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-09-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)
), summary AS (
    SELECT CAST(l.date AS DATE) AS date, l.fetched_at,
           (SELECT count(*) FROM stored s WHERE s.measure_date = CAST(l.date AS DATE)) AS valid_rows
    FROM latest l
)
SELECT d.date,
       CASE WHEN s.fetched_at IS NULL THEN 'missing'
            WHEN s.valid_rows = 0 THEN 'empty'
            WHEN s.fetched_at < d.date + INTERVAL 1 DAY THEN 'partial' END AS status,
       s.fetched_at AS latest_fetch
FROM days d LEFT JOIN summary s USING (date)
WHERE s.fetched_at IS NULL OR s.valid_rows = 0 OR s.fetched_at < d.date + INTERVAL 1 DAY
