-- Each transaction's fee split among its contracts by their positive own steps.
-- uses: linked_calls, mainnet_transactions
SELECT address AS contract, count(DISTINCT tx_hash) AS n_transactions, fsum(amount) AS fee_wei
FROM (
    SELECT
        address, tx_hash,
        actual_fee::DOUBLE * individual_steps / sum(individual_steps) OVER (PARTITION BY tx_hash)
            AS amount
    FROM linked_calls JOIN mainnet_transactions USING (block_number, tx_hash)
    WHERE individual_steps > 0 AND actual_fee IS NOT NULL
)
GROUP BY address
