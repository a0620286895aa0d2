-- Each refetched answer's outcome and diffs. Shapes inside the list of diffs are not judged here.
SELECT
    response_id, block_number, fetched_at,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
        WHEN json_type(document, '$.error') != 'NULL' THEN 'node_error'
        WHEN coalesce(json_type(diffs), 'NULL') = 'NULL' THEN 'no_result'
        WHEN json_type(diffs) != 'ARRAY' THEN 'corrupt'
        ELSE 'ok'
    END AS outcome,
    from_json(diffs, '[{"address": "VARCHAR", "storage_entries": [{"key": "VARCHAR"}]}]')
        AS storage_diffs
FROM (
    SELECT
        *,
        CASE WHEN json_valid(body) THEN body END AS document,
        json_extract(document, '$.result.state_diff.storage_diffs') AS diffs
    FROM state_refetches
)
