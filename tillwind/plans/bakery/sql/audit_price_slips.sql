WITH priced AS (SELECT * FROM ${till_lines} WHERE unit_price > 0),
usual AS (
    SELECT article, year, month, unit_price AS usual_price
    FROM priced
    GROUP BY article, year, month, unit_price
    QUALIFY row_number() OVER (PARTITION BY article, year, month ORDER BY count(*) DESC, unit_price) = 1
)
SELECT * EXCLUDE (year, month, hour_of_day, amount)
FROM priced JOIN usual USING (article, year, month)
WHERE greatest(unit_price, usual_price) >= 10 * least(unit_price, usual_price)
