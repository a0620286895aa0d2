-- The execution calls between each two different contracts.
-- uses: mainnet_calls
SELECT
    caller_address AS caller,
    address AS callee,
    count(*) AS n_calls,
    count(DISTINCT tx_hash) AS n_transactions,
    sum(steps)::BIGINT AS inclusive_steps,
    min(block_number) AS first_block,
    max(block_number) AS last_block
FROM mainnet_calls
WHERE is_execution AND caller_address != address
GROUP BY caller_address, address
