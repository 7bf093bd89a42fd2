WITH versions AS (
    SELECT guid, min(fetch_id) AS old_fetch_id, max(fetch_id) AS new_fetch_id,
        arg_min(answers, fetch_id) AS olds, arg_max(answers, fetch_id) AS news
    FROM parsed_payloads
    WHERE answers IS NOT NULL
    GROUP BY guid
), pairs AS (
    SELECT *,
        olds[slot + 1] ->> 'Value' AS old_value, news[slot + 1] ->> 'Value' AS new_value,
        json_type(olds[slot + 1], '$.Value') = 'ARRAY' AS was_list,
        json_type(news[slot + 1], '$.Value') = 'ARRAY' AS is_list
    FROM (SELECT *, unnest(range(greatest(len(olds), len(news)))) AS slot FROM versions)
)
SELECT guid, slot::INTEGER AS slot, old_fetch_id, new_fetch_id,
    CASE WHEN old_value IS NULL THEN 'added'
        WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    if(was_list, NULL, old_value) AS old_text, if(is_list, NULL, new_value) AS new_text
FROM pairs
WHERE old_value IS DISTINCT FROM new_value OR was_list <> is_list
