SELECT ticket_number, count(DISTINCT article) AS number_of_articles
FROM bakery_sales
WHERE strftime(sale_date, '%Y-%m') = '2021-12'
GROUP BY ALL
HAVING number_of_articles >= 5
