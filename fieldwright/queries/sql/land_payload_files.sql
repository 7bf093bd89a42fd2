SELECT fetch_id, guid, fetched_at, fetched_at::DATE AS fetch_day, sha256(payload) AS payload_sha256
FROM activity_payloads
