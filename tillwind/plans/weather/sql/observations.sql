-- The most recent history reading for each postal code and time.
SELECT *, coalesce(rain_1h, 0) + coalesce(snow_1h, 0) AS amount
FROM ${loadable_readings}
WHERE feed = 'history' AND postal_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY postal_code, dt ORDER BY queried_at DESC, response_id DESC, position DESC) = 1
