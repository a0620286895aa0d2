-- Each contract's amounts in each block, from a full rebuild after the repair.
-- uses: storage_diffs_repair, steps_per_contract_per_block, block_fee, builtin_gas_per_block
SELECT
    block_number, contract,
    fee * if(storage_gas = 0, 0, storage_gas / divisor) AS l1_fee,
    fee * compute_gas / divisor * steps / nullif(all_steps, 0) AS l2_fee
FROM (
    SELECT
        block_number, contract,
        paid.block_fee::DOUBLE AS fee,
        coalesce(steps_per_contract, 0) AS steps,
        sum(steps) OVER block AS all_steps,
        coalesce(1024 * (updates_per_block + 1), 0) AS storage_gas,
        builtin_gas + 0.01 * all_steps::BIGINT AS compute_gas,
        nullif((sum(storage_gas) OVER block)::BIGINT + compute_gas, 0)::DOUBLE AS divisor
    FROM steps_per_contract_per_block
    FULL JOIN storage_diffs_repair USING (block_number, contract)
    JOIN block_fee paid USING (block_number)
    JOIN builtin_gas_per_block USING (block_number)
    WINDOW block AS (PARTITION BY block_number)
)
