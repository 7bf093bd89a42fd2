WITH stamps AS (
    SELECT document_id AS source_document_id, arg_max(guid, seq) AS stamp
    FROM synced_reports WHERE line_count > 0 GROUP BY ALL
), headers AS (
    SELECT document_id, folio, coalesce(stamp, activity_guid) AS activity_guid,
        (document_id IN (SELECT document_id FROM erp_document_ext))::BIGINT AS ext_rows,
        (document_id IN (SELECT document_id FROM erp_document_fiscal))::BIGINT AS fiscal_rows
    FROM erp_documents LEFT JOIN stamps USING (source_document_id)
    UNION ALL SELECT document_id, consecutive, guid, 1, 1 FROM new_requisitions
)
SELECT headers.*, count(line_number) AS item_rows, sum(qty_used)::DECIMAL(28, 4) AS qty_used
FROM headers LEFT JOIN sync_all_forms USING (document_id)
GROUP BY ALL
