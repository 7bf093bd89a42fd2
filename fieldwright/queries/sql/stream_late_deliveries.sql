WITH reports AS (
    SELECT guid, seq, document_id AS parent, polled_at,
        (SELECT min(created_on) FROM erp_documents WHERE source_document_id = r.document_id)
            AS first_child_at
    FROM match_usage_reports r JOIN first_listings USING (guid, seq)
    WHERE line_count > 0
), acts AS (
    SELECT *,
        CASE WHEN first_child_at <= polled_at THEN polled_at
            WHEN first_child_at <= polled_at + INTERVAL 10 MINUTES THEN first_child_at END AS moment
    FROM reports
)
SELECT document_id, source_document_id,
    arg_max(guid, seq) FILTER (created_on <= moment) AS report_guid,
    arg_max(moment, seq) FILTER (created_on <= moment) AS stamped_at
FROM erp_documents JOIN acts ON parent = source_document_id
GROUP BY ALL
