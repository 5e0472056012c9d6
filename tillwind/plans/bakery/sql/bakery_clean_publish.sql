SELECT DISTINCT *, strftime(sale_date, '%Y-%m') AS sale_month
FROM bakery_sales
WHERE COLUMNS(*) IS NOT NULL AND quantity > 0 AND unit_price <> 0
