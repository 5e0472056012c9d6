SELECT sk_customer, order_week, (lines IS NOT NULL)::INT AS orders_placed, coalesce(COLUMNS('^total_.*'), 0) AS "\0"
FROM (
    SELECT sk_customer, unnest((SELECT list(DISTINCT year_week) FROM date_dimension)) AS order_week
    FROM customer_dimension
)
LEFT JOIN ${weekly_spend} ON fk_customer = sk_customer AND year_week = order_week
