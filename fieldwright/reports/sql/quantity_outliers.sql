WITH judged AS (
    SELECT document_id, line_number, description, qty_requested,
        median(qty_requested::DECIMAL(24, 6)) OVER (PARTITION BY description) AS middle
    FROM requisition_items
    WHERE description IS NOT NULL AND qty_requested IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY description) >= 10
), spread AS (
    SELECT *, median(abs(qty_requested - middle)) OVER (PARTITION BY description) AS deviation
    FROM judged
)
SELECT * EXCLUDE (middle, deviation), middle::DOUBLE AS median_qty, deviation::DOUBLE AS mad
FROM spread
WHERE abs(qty_requested - middle) > 10 * greatest(deviation, 1)
