-- One row per contract and transaction of one of its users.
-- uses: mainnet_calls, mainnet_transactions
SELECT DISTINCT
    address AS contract, tx_hash, sender_address AS visitor,
    date_trunc('month', utc_time)::DATE AS visit_month
FROM mainnet_calls JOIN mainnet_transactions USING (tx_hash)
WHERE is_execution AND sender_address != address
