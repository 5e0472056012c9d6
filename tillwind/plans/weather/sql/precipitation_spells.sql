WITH wet AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY postal_code ORDER BY dt) IS DISTINCT FROM 3600 AS starts
    FROM ${observations}
    WHERE amount > 0
)
SELECT postal_code, first_hour, max(reading_time) AS last_hour, count(*)::INT AS hours,
       sum(amount) AS total_mm, max(amount) AS peak_mm
FROM (SELECT *, max(reading_time) FILTER (starts) OVER (PARTITION BY postal_code ORDER BY dt) AS first_hour FROM wet)
GROUP BY ALL
