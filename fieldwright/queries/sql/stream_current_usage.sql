WITH latest AS (
    SELECT slots[4] AS parent_folio, arg_max(guid, seq) AS guid, max(seq) AS seq
    FROM judged_activities
    WHERE kind = 'usage' AND status = 'valid'
    GROUP BY ALL
)
SELECT parent_folio, product_name, arg_max(quantity, line_number) AS qty_used,
    guid AS report_guid, seq
FROM latest JOIN explode_form_lines USING (guid)
GROUP BY ALL
