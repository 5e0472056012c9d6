-- The customer-360 view in which the lines of a first order are summed into one.
WITH whole_orders AS (
    SELECT order_number, min(order_date) AS order_date, min(fk_order_date) AS fk_order_date,
           sum(unit_price) AS unit_price, sum(discount_value) AS discount_value, sum(price_paid) AS price_paid
    FROM order_facts GROUP BY order_number
)
SELECT profile.*,
       row_number() OVER (PARTITION BY conversion_id ORDER BY order_week) AS week_counter,
       history.* EXCLUDE (sk_customer),
       sum(total_paid_in_week) OVER (PARTITION BY conversion_id ORDER BY order_week) AS conversion_cumulative_revenue,
       sum(total_paid_in_week) OVER (PARTITION BY customer_id ORDER BY order_week, conversion_id)
           AS lifetime_cumulative_revenue
FROM (WITH order_facts AS (FROM whole_orders) FROM ${conversion_first_order}) AS profile
JOIN conversions USING (conversion_id)
JOIN ${customer_week_history} AS history
    ON sk_customer = fk_customer
   AND order_week >= conversion_week AND order_week < coalesce(next_conversion_week, '2024-W01')
