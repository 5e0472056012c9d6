-- Every reading of every feed, with the first required field that it lacks as its reason.
SELECT * EXCLUDE (reading),
       (reading ->> 'dt')::BIGINT AS dt,
       make_timestamp(dt * 1000000) AS reading_time,
       reading ->> '/weather/0/main' AS weather,
       reading ->> '/weather/0/description' AS description,
       ((reading ->> '/main/temp')::DECIMAL(30, 20) - 273.15)::DECIMAL(10, 2) AS temperature,
       ((reading ->> '/main/feels_like')::DECIMAL(30, 20) - 273.15)::DECIMAL(10, 2) AS feels_like,
       ((reading ->> '/main/temp_min')::DECIMAL(30, 20) - 273.15)::DECIMAL(10, 2) AS temperature_min,
       ((reading ->> '/main/temp_max')::DECIMAL(30, 20) - 273.15)::DECIMAL(10, 2) AS temperature_max,
       (reading ->> '/main/humidity')::INT AS humidity,
       (reading ->> 'visibility')::INT AS visibility,
       (reading ->> '/wind/speed')::DOUBLE AS wind_speed,
       (reading ->> '/wind/gust')::DOUBLE AS wind_gust,
       (reading ->> '/clouds/all')::INT AS clouds,
       (reading ->> '/rain/1h')::DOUBLE AS rain_1h,
       (reading ->> '/rain/3h')::DOUBLE AS rain_3h,
       (reading ->> '/snow/1h')::DOUBLE AS snow_1h,
       (reading ->> '/snow/3h')::DOUBLE AS snow_3h,
       CASE WHEN dt IS NULL THEN 'dt'
            WHEN weather IS NULL THEN 'weather.main'
            WHEN description IS NULL THEN 'weather.description'
            WHEN temperature IS NULL THEN 'main.temp'
            WHEN feels_like IS NULL THEN 'main.feels_like'
            WHEN temperature_min IS NULL THEN 'main.temp_min'
            WHEN temperature_max IS NULL THEN 'main.temp_max'
            WHEN humidity IS NULL THEN 'main.humidity'
            WHEN wind_speed IS NULL THEN 'wind.speed'
            WHEN clouds IS NULL THEN 'clouds.all' END AS reason
FROM (
    SELECT * EXCLUDE (body, document, readings),
           unnest(readings) AS reading, generate_subscripts(readings, 1)::INT AS position
    FROM ${weather_answers}
)
