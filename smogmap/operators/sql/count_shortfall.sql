-- Measured (end-date passages from the start hour on) vs detected per 600 s bucket.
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
), sim AS (SELECT DISTINCT sim_id FROM emission_steps), g AS (
    SELECT s.sim_id, s.box_id, s.end_date,
           CAST(split_part(trim(s.start_hour), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(s.start_hour), ':', 2) AS INTEGER) * 60 AS s0,
           CAST(unnest(range(0, CAST(ceil(s.timesteps / 600) AS BIGINT))) AS INTEGER) AS bucket
    FROM scenarios s JOIN sim USING (sim_id)
), m AS (
    SELECT g.sim_id, g.bucket, count(*) AS measured
    FROM g JOIN stored st ON st.box_id = g.box_id AND st.measure_date = g.end_date
    WHERE hour(st.ts) * 3600 + minute(st.ts) * 60 + second(st.ts) >= g.s0 + 600 * g.bucket
      AND hour(st.ts) * 3600 + minute(st.ts) * 60 + second(st.ts) < g.s0 + 600 * (g.bucket + 1)
    GROUP BY ALL
), c AS (
    SELECT sim_id, CAST(floor(time / 600) AS INTEGER) AS bucket, count(*) AS detected FROM detector_log GROUP BY ALL
), sf AS (
    SELECT g.sim_id, g.bucket, g.bucket * 600 AS bucket_start_s,
           CAST(coalesce(m.measured, 0) AS BIGINT) AS measured, CAST(coalesce(c.detected, 0) AS BIGINT) AS detected
    FROM g LEFT JOIN m USING (sim_id, bucket) LEFT JOIN c USING (sim_id, bucket)
)
SELECT sim_id, bucket, bucket_start_s, measured, detected, greatest(measured - detected, 0) AS shortfall FROM sf
