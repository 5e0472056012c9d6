-- The totals of each customer in each week in which they ordered.
SELECT fk_customer, year_week, week, count(*) AS lines,
       coalesce(sum(unit_price), 0) AS total_before_discounts,
       coalesce(sum(discount_value), 0) AS total_discounts,
       coalesce(sum(price_paid), 0) AS total_paid_in_week
FROM order_facts JOIN date_dimension ON sk_date = fk_order_date JOIN ${numbered_weeks} USING (year_week)
WHERE fk_customer IS NOT NULL
GROUP BY ALL
