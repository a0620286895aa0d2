-- The blocks whose fee goes wholly or partly to nobody.
-- uses: block_fee, block_usage, charged_blocks
SELECT
    block_number,
    CASE
        WHEN is_used IS NULL THEN 'no_usage'
        WHEN storage_gas IS NULL THEN 'no_builtins'
        WHEN builtin_gas IS NULL THEN 'unpriced_builtins'
        WHEN divisor IS NULL THEN 'zero_gas'
        WHEN steps_per_block = 0 THEN 'zero_steps'
    END AS reason,
    paid.block_fee,
    paid.block_fee::DOUBLE * if(reason = 'zero_steps', compute_gas / divisor, 1) AS lost_wei
FROM block_fee paid
LEFT JOIN (SELECT DISTINCT block_number, true AS is_used FROM block_usage) USING (block_number)
LEFT JOIN charged_blocks USING (block_number)
WHERE paid.block_fee != 0 AND reason IS NOT NULL
