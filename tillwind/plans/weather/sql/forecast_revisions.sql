WITH kept AS (
    SELECT *
    FROM ${loadable_readings}
    WHERE feed = 'forecast' AND postal_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY postal_code, dt, queried_at ORDER BY response_id DESC, position DESC) = 1
)
SELECT now.postal_code, now.reading_time, now.queried_at, earlier.queried_at AS previous_queried_at, now.temperature,
       (now.temperature - earlier.temperature)::DECIMAL(10, 2) AS temperature_change,
       now.weather <> earlier.weather AS weather_changed
FROM kept AS now
ASOF JOIN kept AS earlier
    ON now.postal_code = earlier.postal_code AND now.dt = earlier.dt AND now.queried_at > earlier.queried_at
