-- The keys that occur more than once in the raw feeds.
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'traces' AS table_name, block_number, chain_id || ':' || trace_id AS row_key FROM traces
    UNION ALL
    SELECT 'chain_transactions', block_number, chain_id || ':' || tx_hash FROM chain_transactions
    UNION ALL
    SELECT 'state_updates', block_number, 'mainnet' FROM state_updates
)
GROUP BY ALL
HAVING n_rows > 1
