-- The blocks with a header that each loader cannot deliver.
-- uses: usable_updates, mainnet_calls
SELECT DISTINCT
    'diffs' AS loader, block_number,
    CASE
        WHEN fetched_at IS NULL THEN 'missing'
        WHEN error IS NOT NULL THEN 'error'
        ELSE 'no_result'
    END AS reason,
    error AS detail
FROM block_headers LEFT JOIN state_updates USING (block_number)
WHERE block_number NOT IN (SELECT block_number FROM usable_updates)
UNION ALL
SELECT 'steps', block_number, 'missing', NULL
FROM block_headers
WHERE tx_count > 0 AND block_number NOT IN (SELECT block_number FROM mainnet_calls)
