-- Readings with 2025-09-01 00:00 < ts <= 2025-12-31 00:00, any time of day from 0:00 to 23:00.
WITH f AS (
    SELECT doc_id, fetched_at, date_trunc('month', CAST(measure_date AS DATE)) AS doc_month,
           unnest(from_json(json_extract(body, '$.features'), '["json"]')) AS feat
    FROM air_feed
), lcs AS (
    SELECT doc_id, fetched_at, doc_month, TRY_CAST(json_extract_string(feat, '$.properties.internal_id') AS BIGINT) AS sensor_id,
           json_extract(feat, '$.properties.timeValueSeries') AS tvs
    FROM f WHERE json_extract_string(feat, '$.properties.type') = 'lcs'
), newest AS (
    SELECT * FROM lcs
    QUALIFY (fetched_at, doc_id) = max((fetched_at, doc_id)) OVER (PARTITION BY sensor_id, doc_month)
), series AS (
    SELECT sensor_id, unnest(json_keys(tvs)) AS metric, tvs FROM newest WHERE sensor_id IS NOT NULL
), pts AS (
    SELECT sensor_id, CASE metric WHEN 'pm2.5' THEN 'pm25' ELSE metric END AS metric,
           unnest(from_json(json_extract(tvs, '$."' || metric || '"'), '["json"]')) AS pt
    FROM series
), readings AS (
    SELECT sensor_id, ts, metric, max(value) AS value, CAST(date_trunc('month', ts) AS DATE) AS month
    FROM (
        SELECT sensor_id, metric,
               CASE WHEN regexp_full_match(json_extract_string(pt, '$.time'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN strptime(json_extract_string(pt, '$.time'), '%Y-%m-%dT%H:%M:%S') END AS ts,
               TRY_CAST(json_extract_string(pt, '$.value') AS DOUBLE) AS value
        FROM pts
    ) WHERE ts IS NOT NULL AND value IS NOT NULL AND value <> -999
    GROUP BY sensor_id, ts, metric
)
SELECT sensor_id, ts, metric, value FROM readings
WHERE ts > TIMESTAMP '2025-09-01 00:00:00' AND ts <= TIMESTAMP '2025-12-31 00:00:00'
  AND hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 0 AND 23 * 3600
