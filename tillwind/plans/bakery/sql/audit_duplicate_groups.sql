SELECT *, count(*) AS copies FROM bakery_sales GROUP BY ALL HAVING copies > 1
