SELECT postal_code, reading_time, response_id, queried_at, weather, temperature, humidity, wind_speed, rain_1h, snow_1h
FROM ${observations}
