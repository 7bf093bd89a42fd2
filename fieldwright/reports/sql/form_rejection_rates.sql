SELECT form_guid, kind, count(*) AS activities, count(reason) / count(*) AS rejected_share,
    count(*) FILTER (reason = 'malformed_json') AS malformed_json,
    count(*) FILTER (reason = 'missing_field') AS missing_field,
    count(*) FILTER (reason = 'missing_slot') AS missing_slot,
    count(*) FILTER (reason = 'bad_lines') AS bad_lines,
    count(*) FILTER (reason = 'bad_quantity') AS bad_quantity,
    count(*) FILTER (reason = 'missing_location') AS missing_location
FROM validate_activities LEFT JOIN first_payloads USING (guid)
GROUP BY form_guid, kind
