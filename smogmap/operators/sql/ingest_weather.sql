-- The three station products per station and hour, -999 as null.
WITH u AS (
    SELECT STATIONS_ID AS station_id, strptime(MESS_DATUM, '%Y%m%d%H') AS ts,
           nullif(TT_TU, -999) AS wx_temp, nullif(RF_TU, -999) AS wx_humidity,
           NULL::DOUBLE AS pressure_nn, NULL::DOUBLE AS pressure_station, NULL::DOUBLE AS wind_speed, NULL::DOUBLE AS wind_dir
    FROM wx_temperature
    UNION ALL
    SELECT STATIONS_ID, strptime(MESS_DATUM, '%Y%m%d%H'), NULL, NULL, nullif(P, -999), nullif(P0, -999), NULL, NULL FROM wx_pressure
    UNION ALL
    SELECT STATIONS_ID, strptime(MESS_DATUM, '%Y%m%d%H'), NULL, NULL, NULL, NULL, nullif(F, -999), nullif(D, -999) FROM wx_wind
)
SELECT station_id, ts, max(wx_temp) AS wx_temp, max(wx_humidity) AS wx_humidity, max(pressure_nn) AS pressure_nn,
       max(pressure_station) AS pressure_station, max(wind_speed) AS wind_speed, max(wind_dir) AS wind_dir
FROM u GROUP BY ALL
