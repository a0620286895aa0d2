WITH texts AS (
    SELECT DISTINCT doc_id, NULL::VARCHAR AS item_id, coalesce(text, '') AS text
    FROM documents WHERE doc_id IS NOT NULL
    UNION ALL SELECT NULL, item_id::VARCHAR, coalesce(text, '') FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    )
), phrases AS (
    SELECT DISTINCT item_id, ahead AS phrase FROM runs
    WHERE doc_id IS NULL AND (len(ahead) = 10 OR place = 1)
), candidates AS (
    SELECT row_no, place, ahead[1:n] AS phrase
    FROM runs JOIN (SELECT DISTINCT len(phrase) AS n FROM phrases) ON n <= len(ahead)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(place, place + len(phrase))) AS hit
        FROM candidates JOIN phrases USING (phrase)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE doc_id IS NOT NULL
