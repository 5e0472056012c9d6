-- The forecast readings for coming hours, with what was later observed.
SELECT forecast.*, seen.temperature AS observed, seen.weather AS observed_weather
FROM ${loadable_readings} AS forecast
JOIN ${observations} AS seen USING (postal_code, dt)
WHERE forecast.feed = 'forecast' AND forecast.reading_time >= forecast.queried_at
