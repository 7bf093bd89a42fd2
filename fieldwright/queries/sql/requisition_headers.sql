SELECT document_id, guid AS activity_guid, consecutive AS folio, contact_id, slots[9] AS comments,
    cost_center, is_emergency, slots[6] AS ticket,
    TIMESTAMP '2019-10-01' AS date_document, TIMESTAMP '2019-10-01' AS created_on,
    1214 AS module_id, 40 AS document_type_id, 1 AS doc_recipient_id,
    1 AS owned_business_entity_id, 2 AS business_entity_id, 1 AS depot_id, 3 AS language_id,
    3 AS currency_id, 1::DECIMAL(18, 4) AS rate, 0::DECIMAL(18, 4) AS sub_total,
    0::DECIMAL(18, 4) AS total, 0::DECIMAL(18, 4) AS total_tax, 1 AS created_by,
    0 AS financial_operation_id, '3.3' AS annex_version
FROM new_requisitions
