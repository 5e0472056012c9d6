SELECT postal_code, response_id, city, reading_time, weather, temperature,
       count(*) OVER (PARTITION BY postal_code) AS readings
FROM ${loadable_readings}
WHERE feed = 'current' AND postal_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY dt DESC, response_id DESC) = 1
