WITH numbered AS MATERIALIZED (
    SELECT profile.*,
           rank() OVER (PARTITION BY conversion_id ORDER BY order_week) AS week_counter,
           history.* EXCLUDE (sk_customer),
           row_number() OVER (
               ORDER BY order_week, conversion_id, first_order_date NULLS FIRST, first_order_week NULLS FIRST,
                        first_order_unit_price NULLS FIRST, first_order_discount NULLS FIRST,
                        first_order_total_paid NULLS FIRST
           ) AS turn
    FROM ${conversion_first_order} AS profile
    JOIN conversions USING (conversion_id)
    JOIN ${customer_week_history} AS history
        ON sk_customer = fk_customer
       AND order_week >= conversion_week AND order_week < coalesce(next_conversion_week, '2024-W01')
)
SELECT * EXCLUDE (turn),
       sum(total_paid_in_week) OVER (PARTITION BY conversion_id ORDER BY turn) AS conversion_cumulative_revenue,
       sum(total_paid_in_week) OVER (PARTITION BY customer_id ORDER BY turn) AS lifetime_cumulative_revenue
FROM numbered
