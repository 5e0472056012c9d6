WITH RECURSIVE bought AS ${basket_articles},
baskets AS (SELECT DISTINCT ticket_number FROM bought),
held (ticket_number, articles) AS (
    SELECT ticket_number, []::VARCHAR[] FROM baskets
    UNION ALL
    SELECT ticket_number, list_append(articles, article)
    FROM held JOIN bought USING (ticket_number)
    WHERE len(articles) < 5 AND (len(articles) = 0 OR article > articles[-1])
    QUALIFY count(*) OVER (PARTITION BY articles, article) >= (SELECT greatest(5, count(*) / 500) FROM baskets)
)
SELECT articles, len(articles)::INT AS set_size, count(*) AS tickets,
       count(*) / (SELECT count(*) FROM baskets) AS support
FROM held
WHERE len(articles) > 0
GROUP BY articles
