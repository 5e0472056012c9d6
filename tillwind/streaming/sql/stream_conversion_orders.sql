SELECT conversion_id, conversions.fk_customer, conversion_date, conversion_channel, product_name,
       order_number, order_date, price_paid
FROM conversions
JOIN order_facts USING (order_number)
LEFT JOIN product_dimension ON sk_product = conversions.fk_product
