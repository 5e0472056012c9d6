SELECT 'by_quantity' AS result, count(*) AS row_count FROM bakery_sales
UNION ALL SELECT 'top_articles', count(*) FROM ${top_articles_by_month}
UNION ALL SELECT 'large_baskets', count(*) FROM ${large_baskets}
UNION ALL SELECT 'peak_hour', count(*) FROM ${peak_hour}
UNION ALL SELECT 'null_rows', count(*) FROM ${audit_null_rows}
UNION ALL SELECT 'duplicates', count(*) FROM ${audit_duplicate_groups}
UNION ALL SELECT 'quantity_profile', 1
UNION ALL SELECT 'price_profile', 1
UNION ALL SELECT 'bad_quantity', count(*) FROM bakery_sales WHERE quantity <= 0
UNION ALL SELECT 'zero_price', count(*) FROM bakery_sales WHERE unit_price = 0
