-- The product lines of every fetch of a catalogued form.
SELECT fetch_id, guid, line_number::INTEGER AS line_number, kind,
    line ->> '$.Value[0].Value' AS product_name,
    line ->> '$.Value[3].Value' AS quantity_text,
    CASE WHEN regexp_full_match(quantity_text, ' *[+-]?[0-9]+(\.[0-9]{1,4})? *')
        THEN try_cast(quantity_text AS DECIMAL(18, 4)) END AS quantity,
    line ->> '$.Value[4].Value' AS unit
FROM (
    SELECT fetch_id, guid, kind, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (
        SELECT *, json_extract(answers[items_slot + 1], '$.Value[*]') AS lines
        FROM parsed_payloads JOIN form_catalog USING (form_guid)
    )
)
