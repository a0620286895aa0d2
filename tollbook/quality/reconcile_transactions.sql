-- The transactions on which the two feeds disagree.
-- uses: linked_calls, mainnet_transactions
WITH traced AS (
    SELECT block_number, tx_hash, count(*) AS n, sum(individual_steps) FILTER (is_execution) AS own
    FROM linked_calls
    GROUP BY ALL
)
SELECT
    block_number, tx_hash,
    CASE
        WHEN tx_index IS NULL THEN 'no_transaction'
        WHEN n IS NULL THEN 'no_calls'
        WHEN n_steps IS NULL THEN 'no_reported_steps'
        WHEN n_steps != coalesce(own, 0) THEN 'steps_differ'
    END AS finding,
    coalesce(n, 0) AS n_calls,
    coalesce(own, 0)::BIGINT AS traced_steps,
    n_steps AS reported_steps,
    actual_fee
FROM traced FULL JOIN mainnet_transactions USING (block_number, tx_hash)
WHERE finding IS NOT NULL
