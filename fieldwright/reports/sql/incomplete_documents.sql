WITH item_counts AS (
    SELECT document_id, count(*) AS item_rows,
        list(line_number::BIGINT ORDER BY line_number) <> range(1, count(*) + 1) AS has_gap
    FROM erp_document_items
    GROUP BY document_id
), dependents AS (
    SELECT document_id FROM erp_document_ext
    UNION SELECT document_id FROM erp_document_fiscal
    UNION SELECT document_id FROM erp_document_items
), problems AS (
    SELECT document_id, 'no_ext' AS problem
    FROM requisitions ANTI JOIN erp_document_ext USING (document_id)
    UNION ALL
    SELECT document_id, 'no_fiscal'
    FROM requisitions ANTI JOIN erp_document_fiscal USING (document_id)
    UNION ALL
    SELECT document_id, 'no_items' FROM requisitions ANTI JOIN item_counts USING (document_id)
    UNION ALL
    SELECT document_id, 'line_gap' FROM requisitions JOIN item_counts USING (document_id)
    WHERE has_gap
    UNION ALL
    SELECT document_id, 'dangling_source' FROM erp_documents
    WHERE source_document_id NOT IN (SELECT document_id FROM erp_documents)
    UNION ALL
    SELECT document_id, 'no_header' FROM dependents ANTI JOIN erp_documents USING (document_id)
)
SELECT document_id, problem, folio, coalesce(item_rows, 0) AS item_rows
FROM problems LEFT JOIN erp_documents USING (document_id) LEFT JOIN item_counts USING (document_id)
