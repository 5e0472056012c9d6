WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY year, month ORDER BY quantity DESC)::INT AS quantity_rank
    FROM (
        SELECT year, month, article, coalesce(sum(quantity), 0)::BIGINT AS quantity
        FROM ${till_lines}
        WHERE article IS NOT NULL AND sale_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT now.*, month_ago.quantity_rank AS previous_rank, year_ago.quantity AS year_ago_quantity
FROM ranked AS now
LEFT JOIN ranked AS month_ago
    ON month_ago.article = now.article AND month_ago.year * 12 + month_ago.month = now.year * 12 + now.month - 1
LEFT JOIN ranked AS year_ago
    ON year_ago.article = now.article AND year_ago.year = now.year - 1 AND year_ago.month = now.month
