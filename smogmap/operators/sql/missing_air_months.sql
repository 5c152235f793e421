-- Sensor-months of 2025-09..2025-12 without a non-empty newest document, or fetched before the month ended.
WITH f AS (
    SELECT doc_id, fetched_at, CAST(date_trunc('month', CAST(measure_date AS DATE)) AS DATE) AS doc_month,
           unnest(from_json(json_extract(body, '$.features'), '["json"]')) AS feat
    FROM air_feed
), lcs AS (
    SELECT fetched_at, doc_month, TRY_CAST(json_extract_string(feat, '$.properties.internal_id') AS BIGINT) AS sensor_id,
           json_extract(feat, '$.properties.timeValueSeries') AS tvs
    FROM f WHERE json_extract_string(feat, '$.properties.type') = 'lcs'
), series AS (
    SELECT sensor_id, doc_month, fetched_at, tvs, unnest(json_keys(tvs)) AS k FROM lcs
), holding AS (
    SELECT sensor_id, doc_month, max(fetched_at) AS latest_fetch FROM series
    WHERE json_array_length(json_extract(tvs, '$."' || k || '"')) > 0
    GROUP BY ALL
), grid AS (
    SELECT s.sensor_id, CAST(m AS DATE) AS month
    FROM (SELECT DISTINCT sensor_id FROM lcs WHERE sensor_id IS NOT NULL) s,
         range(DATE '2025-09-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)
)
SELECT g.sensor_id, g.month,
       CASE WHEN h.latest_fetch IS NULL THEN 'missing' ELSE 'partial' END AS status, h.latest_fetch
FROM grid g LEFT JOIN holding h ON h.sensor_id = g.sensor_id AND h.doc_month = g.month
WHERE h.latest_fetch IS NULL OR h.latest_fetch < g.month + INTERVAL 1 MONTH
