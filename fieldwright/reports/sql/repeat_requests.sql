WITH originals AS (
    SELECT * FROM requisitions
    QUALIFY activity_guid IS NULL
        OR document_id = min(document_id) OVER (PARTITION BY activity_guid)
), requests AS (
    SELECT DISTINCT document_id, description, cost_center, created_on
    FROM originals JOIN erp_document_items USING (document_id)
    WHERE cost_center IS NOT NULL AND description IS NOT NULL
), linked AS (
    SELECT *, lag(document_id) OVER in_order AS previous_document_id,
        (epoch_us(created_on) - epoch_us(lag(created_on) OVER in_order)) / 3.6e9 AS hours_between
    FROM requests
    WINDOW in_order AS (PARTITION BY cost_center, description ORDER BY created_on, document_id)
), runs AS (
    SELECT *,
        count(*) FILTER (hours_between > 720)
            OVER (PARTITION BY cost_center, description ORDER BY created_on, document_id) AS run
    FROM linked
)
SELECT * EXCLUDE (created_on, run),
    row_number() OVER (PARTITION BY cost_center, description, run ORDER BY created_on, document_id)
        AS streak
FROM runs
QUALIFY streak > 1
