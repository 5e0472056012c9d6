SELECT province, city, date, count(*) AS observations, count(DISTINCT postal_code) AS locations,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature)::DOUBLE AS mean_temperature, avg(amount) AS mean_hourly_precipitation,
       first(weather ORDER BY hours DESC, weather) AS prevailing_weather
FROM (
    SELECT *, reading_time::DATE AS date, count(*) OVER (PARTITION BY province, city, date, weather) AS hours
    FROM ${observations}
)
GROUP BY ALL
