SELECT sale_datetime, coalesce(sum(amount), 0) AS revenue, sum(revenue) OVER (ORDER BY sale_datetime) AS running_revenue
FROM ${till_lines}
WHERE sale_datetime IS NOT NULL
GROUP BY sale_datetime
