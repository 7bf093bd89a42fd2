SELECT form_guid, slot::INTEGER AS slot, api_id, count(*) AS activities,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(*) OVER (PARTITION BY form_guid, slot) AS labels_in_slot,
    row_number() OVER (PARTITION BY form_guid, slot ORDER BY count(*) DESC, api_id) = 1 AS is_usual
FROM (
    SELECT form_guid, fetched_at, generate_subscripts(answers, 1) - 1 AS slot,
        unnest(answers) ->> 'apiId' AS api_id
    FROM first_payloads
)
WHERE form_guid IS NOT NULL AND api_id IS NOT NULL
GROUP BY form_guid, slot, api_id
