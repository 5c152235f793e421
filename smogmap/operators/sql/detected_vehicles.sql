-- Distinct vehicles per scenario and 600 s bucket.
SELECT sim_id, CAST(floor(time / 600) AS INTEGER) AS bucket, vehicle_id, min(time) AS first_seen, count(*) AS detections
FROM detector_log GROUP BY ALL
