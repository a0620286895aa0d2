-- Steps and storage entries of every contract that ran or wrote in a block.
-- uses: steps_per_contract_per_block, storage_diffs_load
SELECT
    block_number, contract,
    coalesce(steps_per_contract, 0) AS steps_per_contract,
    coalesce(updates_per_block, 0) AS diffs_per_contract
FROM steps_per_contract_per_block FULL JOIN storage_diffs_load USING (block_number, contract)
