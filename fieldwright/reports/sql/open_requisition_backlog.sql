WITH calendar AS (
    SELECT cost_center,
        unnest(generate_series(DATE '2019-03-01', DATE '2019-09-30', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT cost_center FROM first_deliveries)
)
SELECT cost_center, day, count(*) FILTER (created_on::DATE = day) AS opened,
    count(*) FILTER (delivered_on::DATE = day) AS closed,
    count(*) FILTER (created_on::DATE <= day) - count(*) FILTER (delivered_on::DATE <= day)
        AS backlog
FROM calendar JOIN first_deliveries USING (cost_center)
GROUP BY ALL
