WITH numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM whitespace_words
), runs AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER by_place || ' ' || lead(word, 2) OVER by_place AS run
    FROM numbered
    WINDOW by_place AS (PARTITION BY doc_id ORDER BY place)
), repeated_runs AS (
    SELECT doc_id, place
    FROM runs
    WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM repeated_runs)
    GROUP BY doc_id
), duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM whitespace_words
    LEFT JOIN repeats USING (doc_id)
    LEFT JOIN duplicates USING (doc_id)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counts
