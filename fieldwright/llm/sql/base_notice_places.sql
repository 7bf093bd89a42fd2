WITH numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM alphanumeric_words
), ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS phrase
    FROM numbered
), places AS (
    SELECT doc_id, place, CASE
        WHEN phrase = 'under the mit license ' THEN 'mit'
        WHEN phrase = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(phrase, 'cc by nc ') THEN 'cc-by-nc'
    END AS label
    FROM ahead
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM alphanumeric_words
LEFT JOIN places USING (doc_id)
GROUP BY ALL
