WITH months AS (
    SELECT year, month, coalesce(sum(total), 0)::BIGINT AS deaths
    FROM ${death_records_clean}
    WHERE NOT rejected
    GROUP BY ALL
),
years AS (
    SELECT year, sum(deaths)::BIGINT AS total,
           first(month ORDER BY deaths DESC, month) FILTER (month IS NOT NULL) AS month_with_most_deaths,
           max(deaths) FILTER (month IS NOT NULL) AS number_of_deaths_in_month
    FROM months
    GROUP BY ALL
)
SELECT year, total,
       CASE WHEN lag(year, 4) OVER series > 1944 THEN avg(total) OVER (series ROWS 4 PRECEDING) END::DECIMAL(18, 2)
           AS five_year_rolling_average,
       (sum(total) OVER series)::BIGINT AS total_deaths_since_1940,
       month_with_most_deaths, number_of_deaths_in_month
FROM years
WINDOW series AS (ORDER BY year)
QUALIFY month_with_most_deaths IS NOT NULL
