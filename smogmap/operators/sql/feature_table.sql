-- Hourly model input per simulated scenario: observations plus oversampled emissions,
-- numeric gaps filled linearly in elapsed time, trailing gaps with the last value.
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
), obs AS (
SELECT k.box_id, k.ts, CAST(t.vehicles AS BIGINT) AS vehicles, a.no2, a.pm25, a.pm10, a.o3, a.temp, a.hum,
       w.wx_temp, w.wx_humidity, w.pressure_nn, w.wind_speed, w.wind_dir
FROM keys k LEFT JOIN traffic t USING (box_id, ts) LEFT JOIN air a USING (box_id, ts) LEFT JOIN wx w USING (box_id, ts)
), flat AS (
    SELECT sim_id, time AS time_s, unnest(vehicle, recursive := true)
    FROM emission_steps WHERE vehicle IS NOT NULL
), proj AS (
    SELECT *, (((y + 5560000.0 - 0.0) / 6364902.166165086) - 0.0008377321640600574 * sin(2 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * cosh(2 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 5.905869567933988e-08 * sin(4 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * cosh(4 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 1.6734888803548486e-10 * sin(6 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * cosh(6 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 2.1677377630220362e-13 * sin(8 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * cosh(8 * ((x + 440000.0 - 500000.0) / 6364902.166165086))) AS xi_p, (((x + 440000.0 - 500000.0) / 6364902.166165086) - 0.0008377321640600574 * cos(2 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * sinh(2 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 5.905869567933988e-08 * cos(4 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * sinh(4 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 1.6734888803548486e-10 * cos(6 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * sinh(6 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 2.1677377630220362e-13 * cos(8 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * sinh(8 * ((x + 440000.0 - 500000.0) / 6364902.166165086))) AS eta_p FROM flat
), conf AS (
    SELECT *, asin(sin(xi_p) / cosh(eta_p)) AS chi FROM proj
), samples AS (
    SELECT sim_id, time_s, id AS vehicle_id, eclass,
           degrees(chi + 0.003356551469125213 * sin(2 * chi) + 6.571873083960133e-06 * sin(4 * chi) + 1.76465640047585e-08 * sin(6 * chi) + 5.4004820816935436e-11 * sin(8 * chi)) AS lat,
           9.0 + degrees(atan2(sinh(eta_p), cos(xi_p))) AS lng,
           CO2 AS co2, CO AS co, HC AS hc, NOx AS nox, PMx AS pmx, fuel, speed
    FROM conf
), grid AS (
    SELECT sim_id, CAST(floor(time_s / 60) AS BIGINT) AS minute, lat_cell, lng_cell,
           sum(co2) / 1000 AS co2, sum(co) / 1000 AS co, sum(nox) / 1000 AS nox, sum(pmx) / 1000 AS pmx, sum(fuel) AS fuel
    FROM (SELECT *, CAST(round_even(lat * 1000, 0) AS BIGINT) AS lat_cell, CAST(round_even(lng * 1000, 0) AS BIGINT) AS lng_cell FROM samples) GROUP BY ALL
), box_cells AS (
    SELECT s.sim_id, s.box_id, CAST(round_even(b.lat * 1000, 0) AS BIGINT) AS lat_cell,
           CAST(round_even(b.lng * 1000, 0) AS BIGINT) AS lng_cell
    FROM scenarios s JOIN boxes b USING (box_id)
), minutes AS (
    SELECT c.sim_id, g.minute, g.nox, g.pmx FROM grid g JOIN box_cells c USING (sim_id, lat_cell, lng_cell)
), hours AS (
    SELECT s.sim_id, count(*) AS h
    FROM scenarios s JOIN obs o ON o.box_id = s.box_id
    WHERE CAST(o.ts AS DATE) BETWEEN s.start_date AND s.end_date
      AND hour(o.ts) * 3600 + minute(o.ts) * 60 + second(o.ts)
          BETWEEN CAST(split_part(trim(s.start_hour), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(s.start_hour), ':', 2) AS INTEGER) * 60
              AND CAST(split_part(trim(s.end_hour), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(s.end_hour), ':', 2) AS INTEGER) * 60
    GROUP BY s.sim_id
), numbered AS (
    SELECT m.sim_id, m.nox, m.pmx, row_number() OVER (PARTITION BY m.sim_id ORDER BY m.minute) - 1 AS i,
           count(*) OVER (PARTITION BY m.sim_id) AS s_len
    FROM minutes m
), copies AS (
    SELECT n.sim_id, n.nox, n.pmx, n.i, n.s_len, h.h, unnest(range(0, (60 * h.h + n.s_len - 1) // n.s_len)) AS k
    FROM numbered n JOIN hours h USING (sim_id)
), blocks AS (
    SELECT sim_id, CAST(floor((k * s_len + i) / 60) AS BIGINT) AS block,
           sum(nox * (0.8 + 0.4 * k * s_len / (60.0 * h))) AS nox, sum(pmx * (0.8 + 0.4 * k * s_len / (60.0 * h))) AS pmx
    FROM copies GROUP BY ALL
), scen_obs AS (
    SELECT s.sim_id, o.*, row_number() OVER (PARTITION BY s.sim_id ORDER BY o.ts) - 1 AS j
    FROM scenarios s JOIN obs o ON o.box_id = s.box_id
    WHERE CAST(o.ts AS DATE) BETWEEN s.start_date AND s.end_date
      AND hour(o.ts) * 3600 + minute(o.ts) * 60 + second(o.ts) BETWEEN CAST(split_part(trim(s.start_hour), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(s.start_hour), ':', 2) AS INTEGER) * 60 AND CAST(split_part(trim(s.end_hour), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(s.end_hour), ':', 2) AS INTEGER) * 60
      AND s.sim_id IN (SELECT DISTINCT sim_id FROM emission_steps)
), joined AS (
    SELECT o.sim_id, o.box_id, o.ts, CAST(o.vehicles AS DOUBLE) AS vehicles, o.no2, o.pm25, o.pm10, o.o3, o.temp, o.hum,
           o.wx_temp, o.wx_humidity, o.pressure_nn, o.wind_speed, o.wind_dir, b.nox, b.pmx,
           o.no2 IS NULL AS filled_no2, o.pm10 IS NULL AS filled_pm10, o.pm25 IS NULL AS filled_pm25
    FROM scen_obs o LEFT JOIN blocks b ON b.sim_id = o.sim_id AND b.block = o.j
), edges AS (
    SELECT *, last_value(vehicles IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_vehicles, last_value(CASE WHEN vehicles IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_vehicles, first_value(vehicles IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_vehicles, first_value(CASE WHEN vehicles IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_vehicles, last_value(no2 IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_no2, last_value(CASE WHEN no2 IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_no2, first_value(no2 IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_no2, first_value(CASE WHEN no2 IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_no2, last_value(pm25 IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_pm25, last_value(CASE WHEN pm25 IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_pm25, first_value(pm25 IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_pm25, first_value(CASE WHEN pm25 IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_pm25, last_value(pm10 IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_pm10, last_value(CASE WHEN pm10 IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_pm10, first_value(pm10 IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_pm10, first_value(CASE WHEN pm10 IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_pm10, last_value(o3 IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_o3, last_value(CASE WHEN o3 IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_o3, first_value(o3 IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_o3, first_value(CASE WHEN o3 IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_o3, last_value(temp IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_temp, last_value(CASE WHEN temp IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_temp, first_value(temp IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_temp, first_value(CASE WHEN temp IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_temp, last_value(hum IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_hum, last_value(CASE WHEN hum IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_hum, first_value(hum IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_hum, first_value(CASE WHEN hum IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_hum, last_value(wx_temp IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_wx_temp, last_value(CASE WHEN wx_temp IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_wx_temp, first_value(wx_temp IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_wx_temp, first_value(CASE WHEN wx_temp IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_wx_temp, last_value(wx_humidity IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_wx_humidity, last_value(CASE WHEN wx_humidity IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_wx_humidity, first_value(wx_humidity IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_wx_humidity, first_value(CASE WHEN wx_humidity IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_wx_humidity, last_value(pressure_nn IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_pressure_nn, last_value(CASE WHEN pressure_nn IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_pressure_nn, first_value(pressure_nn IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_pressure_nn, first_value(CASE WHEN pressure_nn IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_pressure_nn, last_value(wind_speed IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_wind_speed, last_value(CASE WHEN wind_speed IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_wind_speed, first_value(wind_speed IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_wind_speed, first_value(CASE WHEN wind_speed IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_wind_speed, last_value(wind_dir IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_wind_dir, last_value(CASE WHEN wind_dir IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_wind_dir, first_value(wind_dir IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_wind_dir, first_value(CASE WHEN wind_dir IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_wind_dir, last_value(nox IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_nox, last_value(CASE WHEN nox IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_nox, first_value(nox IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_nox, first_value(CASE WHEN nox IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_nox, last_value(pmx IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_pmx, last_value(CASE WHEN pmx IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_pmx, first_value(pmx IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_pmx, first_value(CASE WHEN pmx IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY sim_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_pmx FROM joined
), features AS (
    SELECT sim_id, box_id, ts, CASE WHEN vehicles IS NOT NULL THEN vehicles WHEN pv_vehicles IS NOT NULL AND nv_vehicles IS NOT NULL THEN pv_vehicles + (nv_vehicles - pv_vehicles) * (epoch(ts) - pt_vehicles) / (nt_vehicles - pt_vehicles) WHEN pv_vehicles IS NOT NULL THEN pv_vehicles END AS vehicles, CASE WHEN no2 IS NOT NULL THEN no2 WHEN pv_no2 IS NOT NULL AND nv_no2 IS NOT NULL THEN pv_no2 + (nv_no2 - pv_no2) * (epoch(ts) - pt_no2) / (nt_no2 - pt_no2) WHEN pv_no2 IS NOT NULL THEN pv_no2 END AS no2, CASE WHEN pm25 IS NOT NULL THEN pm25 WHEN pv_pm25 IS NOT NULL AND nv_pm25 IS NOT NULL THEN pv_pm25 + (nv_pm25 - pv_pm25) * (epoch(ts) - pt_pm25) / (nt_pm25 - pt_pm25) WHEN pv_pm25 IS NOT NULL THEN pv_pm25 END AS pm25, CASE WHEN pm10 IS NOT NULL THEN pm10 WHEN pv_pm10 IS NOT NULL AND nv_pm10 IS NOT NULL THEN pv_pm10 + (nv_pm10 - pv_pm10) * (epoch(ts) - pt_pm10) / (nt_pm10 - pt_pm10) WHEN pv_pm10 IS NOT NULL THEN pv_pm10 END AS pm10, CASE WHEN o3 IS NOT NULL THEN o3 WHEN pv_o3 IS NOT NULL AND nv_o3 IS NOT NULL THEN pv_o3 + (nv_o3 - pv_o3) * (epoch(ts) - pt_o3) / (nt_o3 - pt_o3) WHEN pv_o3 IS NOT NULL THEN pv_o3 END AS o3, CASE WHEN temp IS NOT NULL THEN temp WHEN pv_temp IS NOT NULL AND nv_temp IS NOT NULL THEN pv_temp + (nv_temp - pv_temp) * (epoch(ts) - pt_temp) / (nt_temp - pt_temp) WHEN pv_temp IS NOT NULL THEN pv_temp END AS temp, CASE WHEN hum IS NOT NULL THEN hum WHEN pv_hum IS NOT NULL AND nv_hum IS NOT NULL THEN pv_hum + (nv_hum - pv_hum) * (epoch(ts) - pt_hum) / (nt_hum - pt_hum) WHEN pv_hum IS NOT NULL THEN pv_hum END AS hum, CASE WHEN wx_temp IS NOT NULL THEN wx_temp WHEN pv_wx_temp IS NOT NULL AND nv_wx_temp IS NOT NULL THEN pv_wx_temp + (nv_wx_temp - pv_wx_temp) * (epoch(ts) - pt_wx_temp) / (nt_wx_temp - pt_wx_temp) WHEN pv_wx_temp IS NOT NULL THEN pv_wx_temp END AS wx_temp, CASE WHEN wx_humidity IS NOT NULL THEN wx_humidity WHEN pv_wx_humidity IS NOT NULL AND nv_wx_humidity IS NOT NULL THEN pv_wx_humidity + (nv_wx_humidity - pv_wx_humidity) * (epoch(ts) - pt_wx_humidity) / (nt_wx_humidity - pt_wx_humidity) WHEN pv_wx_humidity IS NOT NULL THEN pv_wx_humidity END AS wx_humidity, CASE WHEN pressure_nn IS NOT NULL THEN pressure_nn WHEN pv_pressure_nn IS NOT NULL AND nv_pressure_nn IS NOT NULL THEN pv_pressure_nn + (nv_pressure_nn - pv_pressure_nn) * (epoch(ts) - pt_pressure_nn) / (nt_pressure_nn - pt_pressure_nn) WHEN pv_pressure_nn IS NOT NULL THEN pv_pressure_nn END AS pressure_nn, CASE WHEN wind_speed IS NOT NULL THEN wind_speed WHEN pv_wind_speed IS NOT NULL AND nv_wind_speed IS NOT NULL THEN pv_wind_speed + (nv_wind_speed - pv_wind_speed) * (epoch(ts) - pt_wind_speed) / (nt_wind_speed - pt_wind_speed) WHEN pv_wind_speed IS NOT NULL THEN pv_wind_speed END AS wind_speed, CASE WHEN wind_dir IS NOT NULL THEN wind_dir WHEN pv_wind_dir IS NOT NULL AND nv_wind_dir IS NOT NULL THEN pv_wind_dir + (nv_wind_dir - pv_wind_dir) * (epoch(ts) - pt_wind_dir) / (nt_wind_dir - pt_wind_dir) WHEN pv_wind_dir IS NOT NULL THEN pv_wind_dir END AS wind_dir, CASE WHEN nox IS NOT NULL THEN nox WHEN pv_nox IS NOT NULL AND nv_nox IS NOT NULL THEN pv_nox + (nv_nox - pv_nox) * (epoch(ts) - pt_nox) / (nt_nox - pt_nox) WHEN pv_nox IS NOT NULL THEN pv_nox END AS nox, CASE WHEN pmx IS NOT NULL THEN pmx WHEN pv_pmx IS NOT NULL AND nv_pmx IS NOT NULL THEN pv_pmx + (nv_pmx - pv_pmx) * (epoch(ts) - pt_pmx) / (nt_pmx - pt_pmx) WHEN pv_pmx IS NOT NULL THEN pv_pmx END AS pmx, filled_no2, filled_pm10, filled_pm25 FROM edges
    WHERE (vehicles IS NOT NULL OR pv_vehicles IS NOT NULL) AND (no2 IS NOT NULL OR pv_no2 IS NOT NULL) AND (pm25 IS NOT NULL OR pv_pm25 IS NOT NULL) AND (pm10 IS NOT NULL OR pv_pm10 IS NOT NULL) AND (o3 IS NOT NULL OR pv_o3 IS NOT NULL) AND (temp IS NOT NULL OR pv_temp IS NOT NULL) AND (hum IS NOT NULL OR pv_hum IS NOT NULL) AND (wx_temp IS NOT NULL OR pv_wx_temp IS NOT NULL) AND (wx_humidity IS NOT NULL OR pv_wx_humidity IS NOT NULL) AND (pressure_nn IS NOT NULL OR pv_pressure_nn IS NOT NULL) AND (wind_speed IS NOT NULL OR pv_wind_speed IS NOT NULL) AND (wind_dir IS NOT NULL OR pv_wind_dir IS NOT NULL) AND (nox IS NOT NULL OR pv_nox IS NOT NULL) AND (pmx IS NOT NULL OR pv_pmx IS NOT NULL)
)
SELECT * FROM features
