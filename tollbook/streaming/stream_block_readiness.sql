-- What each block with a header lacks once all rows have arrived.
-- uses: mainnet_calls, mainnet_transactions, usable_updates
WITH reported AS (
    SELECT block_number, count(*) AS n_reported FROM mainnet_transactions GROUP BY ALL
), untraced AS (
    SELECT block_number, count(*) AS n_untraced
    FROM mainnet_transactions ANTI JOIN mainnet_calls USING (block_number, tx_hash)
    GROUP BY ALL
)
SELECT
    block_number,
    tx_count - coalesce(n_reported, 0) AS missing_transactions,
    coalesce(n_untraced, 0) AS untraced_transactions,
    storage_diffs IS NOT NULL AS has_state,
    missing_transactions = 0 AND untraced_transactions = 0 AND has_state AS ready
FROM block_headers
LEFT JOIN reported USING (block_number)
LEFT JOIN untraced USING (block_number)
LEFT JOIN usable_updates USING (block_number)
