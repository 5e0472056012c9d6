SELECT response_id, position::INT AS position,
       (record ->> '_id')::BIGINT AS record_id,
       nullif(regexp_extract(record ->> '/Year~1Année', '^ *([0-9]{1,4}) *\z', 1), '')::INT AS year,
       string_split(record ->> '/Month~1Mois', '/')[1] AS month,
       record ->> '/Place~1Lieu' AS place,
       (record ->> '/Totals ~1 Totaux')::BIGINT AS total,
       year IS NULL AS rejected
FROM (SELECT response_id, unnest(records) AS record, generate_subscripts(records, 1) AS position FROM ${register_pages})
