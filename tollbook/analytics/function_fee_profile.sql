-- Calls, own steps and compute fees per contract and function.
-- uses: linked_calls, charged_blocks
SELECT
    address AS contract, function,
    count(*) AS n_calls,
    sum(individual_steps)::BIGINT AS own_steps,
    max(individual_steps) AS max_own_steps,
    fsum(fee * compute_gas / divisor * individual_steps / nullif(steps_per_block, 0)) AS l2_fee
FROM linked_calls LEFT JOIN charged_blocks USING (block_number)
GROUP BY address, function
