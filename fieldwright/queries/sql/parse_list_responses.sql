WITH lists AS (
    SELECT *,
        CASE WHEN try(json_type(body)) = 'ARRAY' THEN try(json_extract(body, '$[*]')) END AS entries
    FROM list_responses
)
SELECT response_id, generate_subscripts(entries, 1)::INTEGER AS position, window_from,
    'entry' AS status, unnest(entries) ->> 'GUID' AS guid,
    unnest(entries) ->> 'Consecutive' AS consecutive
FROM lists
UNION ALL
SELECT response_id, 0, window_from, if(entries IS NULL, 'failed', 'empty'), NULL, NULL
FROM lists
WHERE coalesce(len(entries), 0) = 0
