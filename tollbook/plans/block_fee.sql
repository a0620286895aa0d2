-- The fees paid in each block.
-- uses: mainnet_transactions
SELECT block_number, sum(actual_fee) AS block_fee FROM mainnet_transactions GROUP BY ALL
