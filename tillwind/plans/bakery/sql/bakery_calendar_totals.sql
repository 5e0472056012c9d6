SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
            WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS level,
       year, month, day,
       count(*) AS lines,
       count(DISTINCT ticket_number) AS tickets,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(amount), 0) AS revenue
FROM (SELECT *, day(sale_date)::INT AS day FROM ${till_lines} WHERE sale_date IS NOT NULL)
GROUP BY ROLLUP (year, month, day)
HAVING count(*) > 0
