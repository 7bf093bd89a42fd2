SELECT * EXCLUDE (fetch_id, created_on, reason)
FROM staging_verdicts
WHERE reason IS NULL AND created_on BETWEEN TIMESTAMP '2019-09-05' AND TIMESTAMP '2019-09-12'
