WITH readings AS ${loadable_readings}
SELECT now.response_id AS current_response_id, forecast.response_id AS forecast_response_id, forecast.position,
       now.postal_code, forecast.reading_time AS forecast_time,
       (forecast.temperature - now.temperature)::DECIMAL(10, 2) AS error
FROM readings AS now
JOIN readings AS forecast
    ON forecast.postal_code = now.postal_code AND forecast.reading_time = date_trunc('hour', now.reading_time)
WHERE now.feed = 'current' AND forecast.feed = 'forecast' AND forecast.reading_time >= forecast.queried_at
  AND abs(forecast.temperature - now.temperature) >= 3
