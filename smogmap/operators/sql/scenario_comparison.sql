-- Simulated vs measured vehicles per simulated scenario, observed day and hour since the start hour.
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
), days AS (SELECT DISTINCT CAST(date AS DATE) AS day FROM passages), g AS (
    SELECT s.sim_id, s.box_id, s.timesteps, d.day,
           d.day + to_seconds(CAST(split_part(trim(s.start_hour), ':', 1) AS INTEGER) * 3600
                            + CAST(split_part(trim(s.start_hour), ':', 2) AS INTEGER) * 60) AS start,
           CAST(unnest(range(0, CAST(ceil(s.timesteps / 3600) AS BIGINT))) AS INTEGER) AS hour
    FROM scenarios s JOIN days d ON d.day BETWEEN s.start_date AND s.end_date
    WHERE s.sim_id IN (SELECT sim_id FROM emission_steps)
), m AS (
    SELECT g.sim_id, g.day, g.hour, count(*) AS n
    FROM g JOIN stored p ON p.box_id = g.box_id AND p.ts >= g.start + to_seconds(3600 * g.hour)
        AND p.ts < g.start + to_seconds(least(3600 * (g.hour + 1), g.timesteps))
    GROUP BY ALL
), d AS (
    SELECT l.sim_id, CAST(floor(l.time / 3600) AS INTEGER) AS hour, count(*) AS n
    FROM detector_log l JOIN scenarios s ON s.sim_id = l.sim_id WHERE l.time >= 0 AND l.time < s.timesteps GROUP BY ALL
)
SELECT g.sim_id, g.day, g.hour, CAST(coalesce(d.n, 0) AS BIGINT) AS simulated, CAST(coalesce(m.n, 0) AS BIGINT) AS measured,
       CAST(coalesce(d.n, 0) - coalesce(m.n, 0) AS BIGINT) AS difference
FROM g LEFT JOIN m ON m.sim_id = g.sim_id AND m.day = g.day AND m.hour = g.hour
       LEFT JOIN d ON d.sim_id = g.sim_id AND d.hour = g.hour
