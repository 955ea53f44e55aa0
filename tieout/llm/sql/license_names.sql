-- In DuckDB's dialect: the words of each document, and the places where one of the three plain names stands.
WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
runs AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split
),
places AS (
    SELECT
        doc_id,
        place,
        CASE
            WHEN a IN ('mit', 'apache') AND b = 'license' THEN a
            WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
        END AS label
    FROM runs
    WHERE label IS NOT NULL
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
