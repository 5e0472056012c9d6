-- The complete readings, forecasts only up to their horizon.
SELECT *
FROM ${all_readings}
WHERE reason IS NULL AND (feed <> 'forecast' OR reading_time < queried_at + INTERVAL 25 HOUR)
