-- The deaths of each named place in each month that has an exact English name.
SELECT place, year, number::INT AS month, coalesce(sum(total), 0)::BIGINT AS deaths
FROM ${death_records_clean} AS records
JOIN range(1, 13) AS months (number) ON records.month = monthname(make_date(2000, number, 1))
WHERE NOT rejected AND place IS NOT NULL
GROUP BY place, year, number
