SELECT guid, fetch_id, reason FROM staging_verdicts WHERE reason IS NOT NULL
