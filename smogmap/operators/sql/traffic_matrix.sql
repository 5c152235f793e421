-- Every bucket with a passage at any box, times every box with a count; zeros filled.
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
), counts AS (
    SELECT box_id,
           date_trunc('hour', ts) + to_minutes(CAST(floor(minute(ts) / 10) * 10 AS INTEGER)) AS ts,
           count(*) AS vehicles
    FROM stored GROUP BY ALL
), buckets AS (SELECT DISTINCT ts FROM counts), listed AS (SELECT DISTINCT box_id FROM counts)
SELECT b.ts, l.box_id, coalesce(c.vehicles, 0) AS vehicles
FROM buckets b CROSS JOIN listed l LEFT JOIN counts c ON c.ts = b.ts AND c.box_id = l.box_id
