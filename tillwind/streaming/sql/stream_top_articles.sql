SELECT *, rank() OVER (PARTITION BY sale_date ORDER BY quantity DESC)::INT AS quantity_rank
FROM (
    SELECT sale_date, article, coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(amount), 0) AS revenue
    FROM ${till_lines}
    WHERE sale_date IS NOT NULL AND article IS NOT NULL
    GROUP BY ALL
)
QUALIFY quantity_rank <= 3
