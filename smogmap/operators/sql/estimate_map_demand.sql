-- 1.25 times all boxes' passages in the end date's 10-minute buckets that start in the scenario's hours.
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
), s AS (
    SELECT sim_id, vehicle_number, end_date,
           CAST(split_part(trim(start_hour), ':', 1) AS INTEGER) * 60 + CAST(split_part(trim(start_hour), ':', 2) AS INTEGER) AS m0,
           CAST(split_part(trim(end_hour), ':', 1) AS INTEGER) * 60 + CAST(split_part(trim(end_hour), ':', 2) AS INTEGER) AS m1
    FROM scenarios
), c AS (
    SELECT s.sim_id, count(*) AS n FROM s JOIN stored p ON p.measure_date = s.end_date
    WHERE (hour(p.ts) * 60 + minute(p.ts)) // 10 * 10 BETWEEN s.m0 AND s.m1 GROUP BY ALL
)
SELECT s.sim_id, CAST(coalesce(round_even(1.25 * c.n, 0), 400) AS BIGINT) AS estimate,
       CAST(coalesce(s.vehicle_number, round_even(1.25 * c.n, 0), 400) AS BIGINT) AS vehicles
FROM s LEFT JOIN c ON c.sim_id = s.sim_id
