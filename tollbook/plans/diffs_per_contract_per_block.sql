-- Storage entries per block and contract, beside the block's total.
-- uses: storage_diffs_load
SELECT
    block_number, contract,
    updates_per_block AS diffs_per_contract,
    (sum(updates_per_block) OVER (PARTITION BY block_number))::BIGINT AS diffs_per_block
FROM storage_diffs_load
