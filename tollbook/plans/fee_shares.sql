-- Each contract's shares of each block's fee, and the amounts.
-- uses: merged_usage, charged_blocks
SELECT
    block_number, contract,
    compute_gas / divisor AS fee_proportion_per_block_steps,
    storage_gas / divisor AS fee_proportion_per_block_diffs,
    if(diffs_per_contract = 0, 0, 1024 * (diffs_per_contract + 1) / divisor)
        AS fee_proportion_per_contract_diffs,
    compute_gas / divisor * steps_per_contract / nullif(steps_per_block, 0)
        AS fee_proportion_per_contract_steps,
    fee * fee_proportion_per_contract_diffs AS l1_fee,
    fee * fee_proportion_per_contract_steps AS l2_fee
FROM merged_usage JOIN charged_blocks USING (block_number)
