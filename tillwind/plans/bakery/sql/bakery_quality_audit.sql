SELECT count(*) AS total_rows,
       (SELECT count(*) FROM ${audit_null_rows}) AS null_rows,
       (SELECT count(*) FROM ${audit_duplicate_groups}) AS duplicate_groups,
       avg(quantity) AS average_quantity, max(quantity) AS max_quantity, min(quantity) AS min_quantity,
       avg(unit_price)::DOUBLE AS average_unit_price,
       max(unit_price) AS max_unit_price, min(unit_price) AS min_unit_price,
       count(*) FILTER (quantity <= 0) AS non_positive_quantity_rows,
       count(*) FILTER (unit_price = 0) AS zero_price_rows
FROM bakery_sales
