-- Storage entries per block and contract once each block's latest good answer has replaced it.
-- uses: judged_answers, storage_diffs_load
WITH chosen AS (
    SELECT * FROM judged_answers
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY block_number ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT *, 'first_load' AS origin FROM storage_diffs_load ANTI JOIN chosen USING (block_number)
UNION ALL
SELECT
    block_number,
    regexp_replace(lower(diff.address), '^0x0*([0-9a-f])', '0x\1'),
    sum(len(diff.storage_entries))::BIGINT,
    'refetch'
FROM (SELECT block_number, unnest(storage_diffs) AS diff FROM chosen)
WHERE diff.address IS NOT NULL AND len(diff.storage_entries) > 0
GROUP BY 1, 2
