WITH hours AS (
    SELECT hour_of_day, sum(quantity) AS sold
    FROM ${till_lines}
    WHERE article = 'Traditional Baguette' AND month = 7
    GROUP BY ALL
)
SELECT hour_of_day FROM hours WHERE sold IS NOT DISTINCT FROM (SELECT max(sold) FROM hours)
