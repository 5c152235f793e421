-- Hourly counts of the latest passage date (or the day before when it has under three hourly
-- buckets with passages), every bucket of that day times every box with a passage that day.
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
), latest_day AS (
    SELECT max(CAST(date AS DATE)) AS d FROM passages
), counts AS (
    SELECT box_id, date_trunc('hour', ts) AS ts, count(*) AS n FROM stored GROUP BY ALL
), probe AS (
    SELECT count(DISTINCT c.ts) AS n FROM counts c, latest_day WHERE CAST(c.ts AS DATE) = latest_day.d
), day AS (
    SELECT CASE WHEN probe.n >= 3 THEN latest_day.d ELSE latest_day.d - 1 END AS d FROM probe, latest_day
), onday AS (
    SELECT c.* FROM counts c, day WHERE CAST(c.ts AS DATE) = day.d
), buckets AS (
    SELECT DISTINCT ts FROM onday
), day_boxes AS (
    SELECT DISTINCT box_id FROM onday
)
SELECT b.ts, x.box_id, CAST(coalesce(o.n, 0) AS BIGINT) AS vehicles, day.d AS day_used
FROM buckets b CROSS JOIN day_boxes x CROSS JOIN day
LEFT JOIN onday o ON o.ts = b.ts AND o.box_id = x.box_id
