-- Each block's fee and builtin gas once all transactions have arrived.
-- uses: mainnet_transactions, builtin_gas_per_block
SELECT block_number, sum(actual_fee) AS block_fee, builtin_gas, max(indexed_at) AS last_indexed_at
FROM mainnet_transactions LEFT JOIN builtin_gas_per_block USING (block_number)
GROUP BY ALL
