WITH monthly AS ${monthly_deaths}
SELECT *, (deaths - baseline)::DECIMAL(18, 2) AS excess
FROM (
    SELECT *, (
        SELECT CASE WHEN count(*) = 5 THEN avg(deaths) END
        FROM monthly
        WHERE place = now.place AND month = now.month AND year BETWEEN now.year - 5 AND now.year - 1
    )::DECIMAL(18, 2) AS baseline
    FROM monthly AS now
)
