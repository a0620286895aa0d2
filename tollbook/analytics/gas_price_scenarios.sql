-- Each contract's fees under nine pairs of prices.
-- uses: merged_usage, charged_blocks
WITH priced AS (
    SELECT *, unnest([512, 1024, 2048]) AS gas_per_diff
    FROM (SELECT *, unnest([0.005, 0.010, 0.020]) AS gas_per_step FROM charged_blocks)
), scenario AS (
    SELECT
        *,
        builtin_gas + gas_per_step * steps_per_block AS compute,
        nullif(compute + gas_per_diff * (diffs_per_block + contracts_per_block), 0)::DOUBLE AS gas
    FROM priced
)
SELECT
    gas_per_step, gas_per_diff, contract,
    fsum(fee * if(diffs_per_contract = 0, 0, gas_per_diff * (diffs_per_contract + 1) / gas))
        AS l1_fee,
    fsum(fee * compute / gas * steps_per_contract / nullif(steps_per_block, 0)) AS l2_fee
FROM merged_usage JOIN scenario USING (block_number)
GROUP BY ALL
