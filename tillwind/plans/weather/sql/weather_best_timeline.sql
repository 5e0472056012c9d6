SELECT postal_code, date_trunc('hour', reading_time) AS hour_start, feed, response_id, weather, temperature, humidity
FROM ${loadable_readings}
WHERE postal_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY postal_code, hour_start
    ORDER BY list_position(['history', 'current', 'forecast'], feed), queried_at DESC, response_id DESC, position DESC
) = 1
