SELECT *, total_discounts::DOUBLE / nullif(total_before_discounts, 0)::DOUBLE AS discount_rate
FROM (
    SELECT product_name, year_week AS order_week,
           coalesce(order_number IN (SELECT order_number FROM conversions), false) AS is_first_order,
           count(*) AS lines,
           coalesce(sum(unit_price), 0) AS total_before_discounts,
           coalesce(sum(discount_value), 0) AS total_discounts,
           coalesce(sum(price_paid), 0) AS total_paid
    FROM order_facts
    LEFT JOIN product_dimension ON sk_product = fk_product
    LEFT JOIN date_dimension ON sk_date = fk_order_date
    GROUP BY 1, 2, 3
)
