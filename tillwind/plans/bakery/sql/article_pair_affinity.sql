WITH bought AS (SELECT *, count(*) OVER (PARTITION BY article) AS holding FROM ${basket_articles})
SELECT a.article AS article_a, b.article AS article_b, count(*) AS tickets,
       count(*) / a.holding AS confidence_ab,
       count(*) / b.holding AS confidence_ba,
       count(*) * (SELECT count(DISTINCT ticket_number) FROM bought) / (a.holding * b.holding) AS lift
FROM bought AS a JOIN bought AS b ON a.ticket_number = b.ticket_number AND a.article < b.article
GROUP BY a.article, b.article, a.holding, b.holding
HAVING count(*) >= 5
