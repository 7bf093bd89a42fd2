WITH matches AS (
    SELECT doc_id,
        regexp_extract_all(
            text, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
        ) AS assigned,
        regexp_extract_all(text, 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(text, '[0-9a-f]+') AS hex_runs
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT doc_id,
    len(list_filter(assigned, lambda found: length(found) >= 8)) AS n_assign,
    len(list_filter(access_keys, lambda found: length(found) >= 16)) AS n_access,
    len(list_filter(hex_runs, lambda found: length(found) >= 32)) AS n_hex
FROM matches
