WITH daily AS (
    SELECT description, created_on::DATE AS day, sum(qty_requested)::DECIMAL(28, 4) AS quantity
    FROM requisition_items
    WHERE description IS NOT NULL AND qty_requested > 0
    GROUP BY ALL
)
SELECT *,
    sum(quantity) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(28, 4) AS quantity_7d,
    sum(quantity) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING)::DECIMAL(28, 4) AS quantity_28d,
    (day - lag(day) OVER by_day)::INTEGER AS days_since_previous
FROM daily
WINDOW by_day AS (PARTITION BY description ORDER BY day)
