SELECT DISTINCT postal_code, reading_time, weather, temperature, humidity
FROM ${loadable_readings}
WHERE feed = 'history' AND postal_code IS NOT NULL
