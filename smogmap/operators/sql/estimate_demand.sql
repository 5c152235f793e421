-- Given vehicle numbers, else the box's 10-minute counts on the end date within the hours.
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
    SELECT box_id, measure_date,
           date_trunc('hour', ts) + to_minutes(CAST(floor(minute(ts) / 10) * 10 AS INTEGER)) AS bucket,
           count(*) AS n
    FROM stored GROUP BY ALL
), hours AS (
    SELECT sim_id, box_id, end_date, vehicle_number,
           CAST(split_part(trim(start_hour), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_hour), ':', 2) AS INTEGER) * 60 AS s0,
           CAST(split_part(trim(end_hour), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(end_hour), ':', 2) AS INTEGER) * 60 AS s1
    FROM scenarios
), est AS (
    SELECT h.sim_id, sum(c.n) AS box_sum
    FROM hours h JOIN counts c ON c.box_id = h.box_id AND c.measure_date = h.end_date
    WHERE hour(c.bucket) * 3600 + minute(c.bucket) * 60 BETWEEN h.s0 AND h.s1
    GROUP BY h.sim_id
)
SELECT h.sim_id,
       CAST(coalesce(h.vehicle_number, e.box_sum, 1000) AS BIGINT) AS vehicles,
       CASE WHEN h.vehicle_number IS NOT NULL THEN 'given' WHEN e.box_sum IS NOT NULL THEN 'box_sum' ELSE 'default' END AS source
FROM hours h LEFT JOIN est e USING (sim_id)
