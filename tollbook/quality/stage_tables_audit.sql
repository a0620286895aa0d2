-- Whether the steps, diffs and usage tables cover the headers' range without repeated keys.
-- uses: exclusive_steps_load, storage_diffs_load, block_usage
WITH keys AS (
    SELECT 'steps' AS table_name, block_number, trace_id AS item FROM exclusive_steps_load
    UNION ALL SELECT 'diffs', block_number, contract FROM storage_diffs_load
    UNION ALL SELECT 'usage', block_number, contract FROM block_usage
), span AS (
    SELECT
        unnest(['steps', 'diffs', 'usage']) AS table_name,
        min(block_number) AS low,
        max(block_number) AS high
    FROM block_headers
)
SELECT
    table_name,
    min(block_number) AS min_block,
    max(block_number) AS max_block,
    count(DISTINCT block_number) AS n_blocks,
    coalesce(high - low + 1, 0) AS expected_blocks,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(*) FILTER (n > 1) AS repeated_keys,
    coalesce(min_block = low AND max_block = high, false)
        AND n_blocks = expected_blocks AND repeated_keys = 0 AS ok
FROM span LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (table_name)
GROUP BY table_name, low, high
