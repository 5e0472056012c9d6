WITH counted AS (
    SELECT conversion_id,
           CASE WHEN count(line.order_number) = 0 THEN 0::BIGINT END AS no_order,
           CASE WHEN count(*) > 1 THEN count(*) END AS several_lines,
           nullif(count(*) FILTER (line.fk_customer <> conversions.fk_customer), 0) AS other_customer,
           nullif(count(*) FILTER (order_date <> conversion_date), 0) AS other_date,
           nullif(count(*) FILTER (price_paid <> unit_price::DECIMAL(38, 2) - discount_value), 0) AS amount_mismatch
    FROM conversions LEFT JOIN order_facts AS line ON line.order_number = conversions.order_number
    GROUP BY conversion_id
)
UNPIVOT counted ON COLUMNS(* EXCLUDE (conversion_id)) INTO NAME issue VALUE lines
