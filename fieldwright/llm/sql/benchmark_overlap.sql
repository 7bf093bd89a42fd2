WITH item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS size
    FROM benchmark
), item_windows AS (
    SELECT item_id, size, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
    )) AS phrase
    FROM item_words
    WHERE len(words) > 0
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM alphanumeric_words
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM numbered
), document_windows AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS phrase
    FROM ahead
    JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM document_windows
    JOIN item_windows USING (size, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM alphanumeric_words
LEFT JOIN hits USING (doc_id)
