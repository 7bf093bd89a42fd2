-- Every fetch with the fields of its payload, which are null unless it is a JSON object.
-- Lists count from 1 here, so slot n is slots[n + 1].
SELECT *,
    body ->> 'GUID' AS payload_guid,
    body ->> 'FormGUID' AS form_guid,
    body ->> 'LocationGUID' AS location_guid,
    body ->> 'CreatedOn' AS created_on_text,
    (body ->> 'Values') IS NOT NULL AS has_values,
    CASE WHEN regexp_matches(created_on_text, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_strptime(left(created_on_text, 19), '%Y-%m-%dT%H:%M:%S') END AS created_on,
    CASE WHEN json_type(body, '$.Values') = 'ARRAY'
        THEN json_extract(body, '$.Values[*]') END AS answers,
    [answer ->> 'Value' FOR answer IN answers] AS slots
FROM (
    SELECT *,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS body
    FROM activity_payloads
)
