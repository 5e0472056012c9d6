-- Each article bought on each ticket, once.
SELECT DISTINCT ticket_number, article
FROM bakery_sales
WHERE ticket_number IS NOT NULL AND article IS NOT NULL AND quantity > 0
