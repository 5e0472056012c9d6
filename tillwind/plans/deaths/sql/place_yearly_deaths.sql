WITH months AS (
    SELECT place, year, month, coalesce(sum(total), 0)::BIGINT AS deaths
    FROM ${death_records_clean}
    WHERE NOT rejected
    GROUP BY ALL
),
years AS (
    SELECT place, year, sum(deaths)::BIGINT AS total,
           first(month ORDER BY deaths DESC, month) FILTER (month IS NOT NULL) AS peak_month,
           max(deaths) FILTER (month IS NOT NULL) AS peak_month_deaths
    FROM months
    GROUP BY ALL
)
SELECT place, year, total, (sum(total) OVER series)::BIGINT AS running_total,
       CASE WHEN lag(year, 4) OVER series > 1944 THEN avg(total) OVER (series ROWS 4 PRECEDING) END::DECIMAL(18, 2)
           AS five_year_rolling_average,
       peak_month, peak_month_deaths
FROM years
WINDOW series AS (PARTITION BY place ORDER BY year)
