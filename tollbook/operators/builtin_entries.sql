-- Every entry of every transaction's builtin counter, with its cost if it has a price.
-- uses: mainnet_transactions, builtin_prices
SELECT block_number, utc_time, builtin, uses, uses::DECIMAL(30, 0) * price AS cost
FROM (
    SELECT
        block_number, utc_time,
        unnest(map_keys(execution_resources.builtin_instance_counter)) AS builtin,
        unnest(map_values(execution_resources.builtin_instance_counter)) AS uses
    FROM mainnet_transactions
) LEFT JOIN builtin_prices USING (builtin)
