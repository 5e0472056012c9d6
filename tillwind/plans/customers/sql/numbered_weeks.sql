-- The week labels of the date dimension, numbered in text order.
SELECT year_week, row_number() OVER (ORDER BY year_week)::INT AS week FROM date_dimension GROUP BY year_week
