-- Own steps per block and contract, beside the block's total.
-- uses: linked_calls
SELECT
    block_number,
    address AS contract,
    sum(individual_steps)::BIGINT AS steps_per_contract,
    (sum(sum(individual_steps)) OVER (PARTITION BY block_number))::BIGINT AS steps_per_block
FROM linked_calls
GROUP BY block_number, address
