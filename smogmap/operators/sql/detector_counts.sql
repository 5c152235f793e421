-- Detections per 600 s bucket of every simulated scenario, zero-filled.
WITH sim AS (SELECT DISTINCT sim_id FROM emission_steps), g AS (
    SELECT s.sim_id, s.box_id, CAST(unnest(range(0, CAST(ceil(s.timesteps / 600) AS BIGINT))) AS INTEGER) AS bucket
    FROM scenarios s JOIN sim USING (sim_id)
), c AS (
    SELECT sim_id, CAST(floor(time / 600) AS INTEGER) AS bucket, count(*) AS detected FROM detector_log GROUP BY ALL
)
SELECT g.sim_id, g.box_id, g.bucket, coalesce(c.detected, 0) AS detected FROM g LEFT JOIN c USING (sim_id, bucket)
