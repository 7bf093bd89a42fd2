WITH stamps AS (
    SELECT document_id AS source_document_id, arg_max(guid, seq) AS stamp
    FROM match_usage_reports WHERE line_count > 0 GROUP BY ALL
)
SELECT document_id, source_document_id, activity_guid AS previous_guid,
    coalesce(stamp, activity_guid) AS activity_guid, stamp IS NOT NULL AS stamped
FROM erp_documents LEFT JOIN stamps USING (source_document_id)
WHERE source_document_id IS NOT NULL
