SELECT * EXCLUDE (fetch_id) FROM payload_lines SEMI JOIN first_payloads USING (fetch_id)
