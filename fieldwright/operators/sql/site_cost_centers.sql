-- Each site with the first answer of its payload.
SELECT location_guid, try(json_extract_string(payload, '$.Values[0].Value')) AS cost_center
FROM location_payloads
