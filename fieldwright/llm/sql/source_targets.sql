WITH sources AS (
    SELECT source, CAST(sum(len(words)) AS BIGINT) AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM whitespace_words
    GROUP BY source
), levels AS (
    -- The words per unit of weight if all sources that fill up before this one are at their cap.
    SELECT (sum(source_size) OVER () - coalesce(sum(3 * source_size) OVER filled, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER filled, 0)) AS level
    FROM sources
    WINDOW filled AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT doc_id, len(words) AS size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM whitespace_words
JOIN sources ON sources.source IS NOT DISTINCT FROM whitespace_words.source
