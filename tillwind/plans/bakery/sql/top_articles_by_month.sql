SELECT year, month, article, sum(quantity)::BIGINT AS quantity, sum(amount) AS revenue,
       rank() OVER (PARTITION BY year, month ORDER BY sum(quantity) DESC NULLS LAST)::INT AS highest_quantity
FROM ${till_lines}
GROUP BY year, month, article
QUALIFY highest_quantity <= 3
