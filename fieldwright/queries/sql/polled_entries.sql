-- The entries of the recorded polls that precede the first one with an incomplete page.
SELECT polled_at, response_id, position, entry ->> 'GUID' AS guid, entry ->> 'Consecutive' AS consecutive
FROM (
    SELECT polled_at, response_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM (
        SELECT *, try(json_extract(body, '$[*]')) AS entries
        FROM poll_responses
        QUALIFY bool_and(coalesce(try(json_type(body)) = 'ARRAY', false)) OVER (ORDER BY polled_at)
    )
)
