SELECT *, (sum(quantity) OVER whole_month)::BIGINT AS month_quantity
FROM (
    SELECT article, month, hour_of_day, sum(quantity)::BIGINT AS quantity
    FROM ${till_lines}
    WHERE article IS NOT NULL AND month IS NOT NULL AND hour_of_day IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
WINDOW whole_month AS (PARTITION BY article, month)
QUALIFY quantity = max(quantity) OVER whole_month
