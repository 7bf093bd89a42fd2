-- Each guid's earliest fetch.
SELECT * FROM parsed_payloads
QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY guid)
