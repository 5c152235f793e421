-- Per box with an air sensor and whole hour: traffic (every hour of every stored date), the
-- paired sensor's complete hours and the station's weather, over the whole span.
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
), f AS (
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
), u AS (
    SELECT STATIONS_ID AS station_id, strptime(MESS_DATUM, '%Y%m%d%H') AS ts,
           nullif(TT_TU, -999) AS wx_temp, nullif(RF_TU, -999) AS wx_humidity,
           NULL::DOUBLE AS pressure_nn, NULL::DOUBLE AS pressure_station, NULL::DOUBLE AS wind_speed, NULL::DOUBLE AS wind_dir
    FROM wx_temperature
    UNION ALL
    SELECT STATIONS_ID, strptime(MESS_DATUM, '%Y%m%d%H'), NULL, NULL, nullif(P, -999), nullif(P0, -999), NULL, NULL FROM wx_pressure
    UNION ALL
    SELECT STATIONS_ID, strptime(MESS_DATUM, '%Y%m%d%H'), NULL, NULL, NULL, NULL, nullif(F, -999), nullif(D, -999) FROM wx_wind
), weather AS (
SELECT station_id, ts, max(wx_temp) AS wx_temp, max(wx_humidity) AS wx_humidity, max(pressure_nn) AS pressure_nn,
       max(pressure_station) AS pressure_station, max(wind_speed) AS wind_speed, max(wind_dir) AS wind_dir
FROM u GROUP BY ALL
), aligned AS (
    SELECT sensor_id, ts,
           max(value) FILTER (WHERE metric = 'no2') AS no2, max(value) FILTER (WHERE metric = 'pm25') AS pm25,
           max(value) FILTER (WHERE metric = 'pm10') AS pm10, max(value) FILTER (WHERE metric = 'o3') AS o3,
           max(value) FILTER (WHERE metric = 'temp') AS temp, max(value) FILTER (WHERE metric = 'hum') AS hum
    FROM readings GROUP BY sensor_id, ts
    HAVING no2 IS NOT NULL AND pm25 IS NOT NULL AND pm10 IS NOT NULL AND o3 IS NOT NULL AND temp IS NOT NULL AND hum IS NOT NULL
), b AS (
    SELECT box_id, air_sensor_id, station_id FROM boxes WHERE air_sensor_id IS NOT NULL
), days AS (
    SELECT DISTINCT CAST(date AS DATE) AS d FROM passages
), counts AS (
    SELECT box_id, date_trunc('hour', ts) AS ts, count(*) AS n FROM stored GROUP BY ALL
), traffic AS (
    SELECT b.box_id, days.d + to_hours(r.h) AS ts, coalesce(c.n, 0) AS vehicles
    FROM b CROSS JOIN days CROSS JOIN range(24) r(h)
    LEFT JOIN counts c ON c.box_id = b.box_id AND c.ts = days.d + to_hours(r.h)
), air AS (
    SELECT b.box_id, a.ts, a.no2, a.pm25, a.pm10, a.o3, a.temp, a.hum FROM aligned a JOIN b ON b.air_sensor_id = a.sensor_id
), wx AS (
    SELECT b.box_id, w.ts, w.wx_temp, w.wx_humidity, w.pressure_nn, w.wind_speed, w.wind_dir
    FROM weather w JOIN b ON b.station_id = w.station_id
), keys AS (
    SELECT box_id, ts FROM traffic UNION SELECT box_id, ts FROM air UNION SELECT box_id, ts FROM wx
)
SELECT k.box_id, k.ts, CAST(t.vehicles AS BIGINT) AS vehicles, a.no2, a.pm25, a.pm10, a.o3, a.temp, a.hum,
       w.wx_temp, w.wx_humidity, w.pressure_nn, w.wind_speed, w.wind_dir
FROM keys k LEFT JOIN traffic t USING (box_id, ts) LEFT JOIN air a USING (box_id, ts) LEFT JOIN wx w USING (box_id, ts)
