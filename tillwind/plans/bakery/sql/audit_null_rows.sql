SELECT * FROM bakery_sales
EXCEPT ALL
SELECT * FROM bakery_sales WHERE COLUMNS(*) IS NOT NULL
