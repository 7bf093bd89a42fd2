WITH matched AS (
    SELECT guid, seq, slots[4] AS parent_folio, line_count, count(document_id) AS candidates,
        min(document_id) AS document_id
    FROM new_activities LEFT JOIN erp_documents ON folio = slots[4]
    WHERE kind = 'usage'
    GROUP BY ALL
)
SELECT *,
    CASE WHEN document_id IS NULL THEN 'orphan'
        WHEN seq = max(seq) OVER (PARTITION BY document_id) THEN 'current'
        ELSE 'superseded' END AS status
FROM matched
