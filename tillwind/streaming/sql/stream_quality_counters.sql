SELECT sale_date, count(*) AS total_rows,
       (SELECT count(*) FROM ${audit_null_rows} WHERE sale_date IS NOT DISTINCT FROM line.sale_date) AS null_rows,
       count(*) FILTER (quantity <= 0) AS non_positive_quantity_rows,
       count(*) FILTER (unit_price = 0) AS zero_price_rows,
       count(*) - count(DISTINCT line) AS surplus_rows
FROM bakery_sales AS line
GROUP BY sale_date
