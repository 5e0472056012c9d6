WITH reported AS (SELECT place, year * 12 + month - 1 AS serial FROM ${monthly_deaths}),
unreported AS (
    SELECT place, unnest(range(min(serial), max(serial))) AS serial FROM reported GROUP BY place
    EXCEPT
    SELECT * FROM reported
)
SELECT place, min(first_day) AS gap_start, max(first_day) AS gap_end, count(*)::INT AS missing_months
FROM (
    SELECT place, make_date(serial // 12, serial % 12 + 1, 1) AS first_day,
           serial - row_number() OVER (PARTITION BY place ORDER BY serial) AS island
    FROM unreported
)
GROUP BY place, island
