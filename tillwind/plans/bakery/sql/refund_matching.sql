SELECT refund.ticket_number, refund.sale_datetime, refund.article, refund.quantity, refund.unit_price, sold.*
FROM (SELECT * FROM bakery_sales WHERE quantity < 0) AS refund
LEFT JOIN LATERAL (
    SELECT sale.sale_datetime AS sold_at, sale.ticket_number AS sold_ticket
    FROM bakery_sales AS sale
    WHERE sale.ticket_number IS NOT NULL
      AND sale.article = refund.article
      AND sale.unit_price = refund.unit_price
      AND sale.quantity = -refund.quantity::BIGINT
      AND sale.sale_datetime BETWEEN refund.sale_datetime - INTERVAL 7 DAY AND refund.sale_datetime
    ORDER BY sold_at DESC, sold_ticket DESC
    LIMIT 1
) AS sold ON true
