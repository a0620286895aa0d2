-- Merged usage beside the totals and the fee of its block.
-- uses: merged_usage, block_fee
SELECT
    block_number, contract,
    steps_per_contract,
    (sum(steps_per_contract) OVER block)::BIGINT AS steps_per_block,
    diffs_per_contract,
    (sum(diffs_per_contract) OVER block)::BIGINT AS diffs_per_block,
    count(*) FILTER (diffs_per_contract > 0) OVER block AS contracts_per_block,
    paid.block_fee
FROM merged_usage JOIN block_fee paid USING (block_number)
WINDOW block AS (PARTITION BY block_number)
