WITH failed AS (
    SELECT *, window_from::DATE AS day,
        window_from - max(window_to) OVER (
            PARTITION BY window_from::DATE ORDER BY window_from, window_to
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS pause
    FROM stream_window_coverage
    WHERE needs_repoll
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 10 MINUTES)
            OVER (PARTITION BY day ORDER BY window_from, window_to) AS request
    FROM failed
)
SELECT min(window_from) AS range_from, max(window_to) AS range_to, count(*) AS failed_windows
FROM numbered
GROUP BY day, request
