WITH keys (link, key, known) AS (
    SELECT 'conversions.fk_customer', fk_customer, fk_customer IN (SELECT sk_customer FROM customer_dimension)
    FROM conversions
    UNION ALL
    SELECT 'conversions.fk_product', fk_product, fk_product IN (SELECT sk_product FROM product_dimension)
    FROM conversions
    UNION ALL
    SELECT 'conversions.fk_conversion_date', fk_conversion_date,
           fk_conversion_date IN (SELECT sk_date FROM date_dimension)
    FROM conversions
    UNION ALL
    SELECT 'conversions.order_number', order_number, order_number IN (SELECT order_number FROM order_facts)
    FROM conversions
    UNION ALL
    SELECT 'order_facts.fk_customer', fk_customer, fk_customer IN (SELECT sk_customer FROM customer_dimension)
    FROM order_facts
    UNION ALL
    SELECT 'order_facts.fk_product', fk_product, fk_product IN (SELECT sk_product FROM product_dimension)
    FROM order_facts
    UNION ALL
    SELECT 'order_facts.fk_order_date', fk_order_date, fk_order_date IN (SELECT sk_date FROM date_dimension)
    FROM order_facts
)
SELECT link, count(keys.link) AS total_rows, count(keys.link) - count(key) AS null_rows,
       count(key) FILTER (known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (known IS NOT TRUE) AS orphan_keys
FROM unnest([
    'conversions.fk_customer', 'conversions.fk_product', 'conversions.fk_conversion_date', 'conversions.order_number',
    'order_facts.fk_customer', 'order_facts.fk_product', 'order_facts.fk_order_date'
]) AS links (link)
LEFT JOIN keys USING (link)
GROUP BY link
