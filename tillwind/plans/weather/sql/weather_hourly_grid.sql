WITH seen AS (SELECT postal_code, reading_time AS seen_at, temperature FROM ${observations} WHERE dt % 3600 = 0),
grid AS (
    SELECT postal_code, unnest(generate_series(min(seen_at), max(seen_at), INTERVAL 1 HOUR)) AS reading_time
    FROM seen
    GROUP BY postal_code
)
SELECT grid.*, temperature, date_diff('hour', seen_at, reading_time)::INT AS hours_stale,
       CASE WHEN row_number() OVER series >= 24 THEN avg(temperature) OVER (series ROWS 23 PRECEDING) END::DOUBLE
           AS mean_24h
FROM grid ASOF JOIN seen ON grid.postal_code = seen.postal_code AND reading_time >= seen_at
WINDOW series AS (PARTITION BY grid.postal_code ORDER BY reading_time)
