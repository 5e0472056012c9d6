SELECT conversion_id, order_week, sk_customer, (row_number() OVER own_weeks)::INT AS week_counter, total_paid_in_week,
       sum(total_paid_in_week) OVER own_weeks AS conversion_cumulative_revenue
FROM conversions
JOIN ${next_conversion} USING (conversion_id)
JOIN date_dimension ON sk_date = fk_conversion_date
JOIN ${customer_week_history}
    ON sk_customer = fk_customer AND order_week >= year_week AND order_week < coalesce(next_conversion_week, '2024-W01')
WINDOW own_weeks AS (PARTITION BY conversion_id ORDER BY order_week)
