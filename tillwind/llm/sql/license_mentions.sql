-- The places where the words of a license's name stand in a row.
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM ${lower_case_texts}
),
places AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
           ) AS onward
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
),
phrases (phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places JOIN phrases ON starts_with(onward, phrase || ' ')) USING (doc_id)
GROUP BY doc_id
