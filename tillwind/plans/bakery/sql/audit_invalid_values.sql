SELECT 'non_positive_quantity' AS rule, * FROM bakery_sales WHERE quantity <= 0
UNION ALL
SELECT 'zero_price', * FROM bakery_sales WHERE unit_price = 0
