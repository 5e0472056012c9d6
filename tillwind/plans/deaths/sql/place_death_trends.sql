SELECT place, count(*)::INT AS years, max(year) AS last_year, regr_slope(deaths, year) AS slope,
       regr_intercept(deaths, year) + regr_slope(deaths, year) * (max(year) + 1) AS projected_deaths
FROM (
    SELECT place, year, coalesce(sum(total), 0) AS deaths
    FROM ${death_records_clean}
    WHERE year > 1944 AND place IS NOT NULL
    GROUP BY ALL
)
GROUP BY place
HAVING count(*) >= 5
