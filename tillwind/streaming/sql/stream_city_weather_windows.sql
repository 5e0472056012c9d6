SELECT province, city, make_timestamp((floor(dt / 7200)::BIGINT - back) * 7200 * 1000000) AS window_start,
       count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature)::DOUBLE AS mean_temperature, max(wind_speed) AS max_wind_speed
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM ${loadable_readings})
WHERE feed = 'current' AND reading_time >= queried_at - INTERVAL 2 HOUR
GROUP BY ALL
