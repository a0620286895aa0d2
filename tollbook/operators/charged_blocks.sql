-- Each block that attribution splits, with its totals and its two kinds of gas.
-- uses: block_usage, builtin_gas_per_block
SELECT DISTINCT
    block_number, steps_per_block, diffs_per_block, contracts_per_block, builtin_gas,
    block_fee::DOUBLE AS fee,
    1024 * (diffs_per_block + contracts_per_block) AS storage_gas,
    builtin_gas + 0.01 * steps_per_block AS compute_gas,
    nullif(storage_gas + compute_gas, 0)::DOUBLE AS divisor
FROM block_usage JOIN builtin_gas_per_block USING (block_number)
