WITH compared AS (
    SELECT doc_id, length(text) AS n_chars,
        regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS body
    FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS text FROM documents)
    WHERE doc_id IS NOT NULL
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY body ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY body) AS group_size,
    row_number() OVER (PARTITION BY body ORDER BY n_chars DESC, doc_id) = 1 AS kept,
    sha256(body) AS text_sha256
FROM compared
