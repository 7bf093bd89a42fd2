SELECT * EXCLUDE (fetch_id, created_on, reason)
FROM staging_verdicts s
WHERE reason IS NULL AND EXISTS (
    SELECT 1 FROM parse_list_responses e JOIN list_responses r USING (response_id)
    WHERE e.guid = s.guid AND s.created_on >= r.window_from AND s.created_on < r.window_to
)
