WITH active AS (SELECT fk_customer, week, min(week) OVER (PARTITION BY fk_customer) AS first_week FROM ${weekly_spend}),
compared AS (
    SELECT week, first_week, was_active
    FROM active
    FULL JOIN (SELECT fk_customer, week + 1 AS week, true AS was_active FROM active) USING (fk_customer, week)
)
SELECT year_week AS order_week,
       count(first_week) AS active_customers,
       count(*) FILTER (first_week = week) AS new_customers,
       count(first_week) FILTER (was_active) AS retained_customers,
       active_customers - new_customers - retained_customers AS returned_customers,
       count(*) FILTER (was_active AND first_week IS NULL) AS lapsed_customers
FROM ${numbered_weeks} LEFT JOIN compared USING (week)
GROUP BY year_week
