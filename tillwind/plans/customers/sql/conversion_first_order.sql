SELECT customer_id, first_name, last_name, conversion_id,
       rank() OVER (PARTITION BY customer_id ORDER BY conversion_id) AS conversion_number,
       conversion_type, conversion_date,
       (SELECT year_week FROM date_dimension WHERE sk_date = fk_conversion_date) AS conversion_week,
       conversion_channel, next_conversion_week,
       line.order_number AS first_order_number,
       order_date AS first_order_date,
       (SELECT year_week FROM date_dimension WHERE sk_date = fk_order_date) AS first_order_week,
       (SELECT product_name FROM product_dimension WHERE sk_product = conversions.fk_product) AS first_order_product,
       unit_price AS first_order_unit_price, discount_value AS first_order_discount,
       price_paid AS first_order_total_paid
FROM conversions
JOIN ${next_conversion} USING (conversion_id)
LEFT JOIN customer_dimension ON sk_customer = conversions.fk_customer
LEFT JOIN order_facts AS line ON line.order_number = conversions.order_number
