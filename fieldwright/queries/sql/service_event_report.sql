SELECT folio AS col_3, site_name AS col_5, event_kind AS col_7, minutes_spent::VARCHAR AS col_9,
    array_to_string([coalesce(text, 'null') FOR text IN [col_3, col_5, col_7, col_9]], ' - ')
        AS line
FROM service_events
WHERE date_doc_delivery = TIMESTAMP '2019-09-03 16:35:31'
