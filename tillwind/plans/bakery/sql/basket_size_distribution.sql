SELECT year, month, number_of_articles, count(*) AS tickets, coalesce(sum(amount), 0) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM (
    SELECT year, month, ticket_number, count(DISTINCT article) AS number_of_articles, sum(amount) AS amount
    FROM ${till_lines}
    WHERE ticket_number IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY year, month, number_of_articles
