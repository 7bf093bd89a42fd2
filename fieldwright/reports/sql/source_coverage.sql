WITH sightings AS (
    SELECT guid, 'feed' AS place FROM activity_feed
    UNION SELECT guid, 'responses' FROM parse_list_responses
    UNION SELECT guid, 'payloads' FROM activity_payloads
)
SELECT guid, bool_or(place = 'feed') AS in_feed, bool_or(place = 'responses') AS in_responses,
    bool_or(place = 'payloads') AS has_payload,
    (SELECT count(*) FROM erp_documents WHERE activity_guid = guid) AS documents
FROM sightings
WHERE guid IS NOT NULL
GROUP BY guid
