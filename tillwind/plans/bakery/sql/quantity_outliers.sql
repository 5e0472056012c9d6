WITH sold AS (SELECT * FROM bakery_sales WHERE quantity > 0),
quartiles AS (
    SELECT article,
           list(quantity::BIGINT ORDER BY quantity)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(quantity::BIGINT ORDER BY quantity)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM sold
    GROUP BY article
)
SELECT sold.*, q3 + 3 * greatest(q3 - q1, 1) AS upper_fence
FROM sold JOIN quartiles USING (article)
WHERE quantity > upper_fence
