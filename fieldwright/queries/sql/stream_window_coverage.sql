SELECT r.window_from, window_to, count(DISTINCT response_id) AS responses,
    count(*) FILTER (status = 'failed') AS failed, count(DISTINCT guid) AS activities,
    bool_and(status = 'failed') AS needs_repoll
FROM list_responses r JOIN parse_list_responses USING (response_id)
GROUP BY ALL
