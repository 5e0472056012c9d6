SELECT fk_customer, year_week AS order_week, lines, total_before_discounts, total_discounts, total_paid_in_week,
       sum(total_paid_in_week) OVER (PARTITION BY fk_customer ORDER BY year_week) AS cumulative_revenue
FROM ${weekly_spend}
