WITH typed AS (
    SELECT product_name AS typed_name, count(*) AS mentions
    FROM explode_form_lines ANTI JOIN erp_products USING (product_name)
    WHERE product_name IS NOT NULL
    GROUP BY ALL
), near AS (
    SELECT typed_name, product_id,
        -- DuckDB counts bytes, so the other characters of a pair are mapped to unused ASCII ones.
        array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), '') AS wide,
        levenshtein(translate(a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS distance
    FROM (SELECT *, lower(trim(typed_name, ' ')) AS a FROM typed)
    JOIN (SELECT *, lower(trim(product_name, ' ')) AS b FROM erp_products)
        ON length(b) BETWEEN length(a) - 2 AND length(a) + 2
)
SELECT typed_name, mentions, first(product_id ORDER BY distance, product_id) AS product_id,
    min(distance)::INTEGER AS distance
FROM typed LEFT JOIN (SELECT * FROM near WHERE distance <= 2) USING (typed_name)
GROUP BY ALL
