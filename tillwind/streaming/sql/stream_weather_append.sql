SELECT feed, response_id, position, queried_at, postal_code, reading_time,
       weather, temperature, humidity, wind_speed, rain_1h, snow_1h
FROM ${loadable_readings}
