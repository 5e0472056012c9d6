-- The loadable readings in the columns of the widest weather table.
SELECT feed, reading_time::DATE AS date, strftime(reading_time, '%H:%M:%S') AS time,
       queried_at::DATE AS date_queried, strftime(queried_at, '%H:%M:%S') AS time_queried,
       longitude, latitude, postal_code, city, province, weather, description,
       temperature, feels_like, temperature_min, temperature_max, humidity, visibility,
       wind_speed, wind_gust, clouds, rain_1h, rain_3h, snow_1h, snow_3h
FROM ${loadable_readings}
