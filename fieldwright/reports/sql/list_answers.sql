SELECT guid, slot::INTEGER AS slot, answer ->> 'apiId' AS api_id, answer ->> 'Value' AS value,
    coalesce(api_id, 'null') || ': ' || coalesce(value, 'null') AS line
FROM (
    SELECT guid, generate_subscripts(answers, 1) - 1 AS slot, unnest(answers) AS answer
    FROM first_payloads
)
WHERE slot <= 14 AND slot <> 6
