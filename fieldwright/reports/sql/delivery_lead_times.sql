SELECT cost_center, emergency, count(*) AS requisitions, count(hours) AS delivered,
    quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT *, (epoch_us(delivered_on) - epoch_us(created_on)) / 3.6e9 AS hours FROM first_deliveries
)
GROUP BY ALL
